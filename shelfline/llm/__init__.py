"""Operations for preparing text corpora and embeddings for model training.

Each module holds one operation on DataFrames. Operations read only the columns
they are told to read, so further columns of any name do no harm.
"""
