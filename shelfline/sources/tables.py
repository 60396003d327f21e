"""Reading the pipeline's input tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfline import schemas


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*[f.name for f in schema.fields])


def read_parquet_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a (partitioned) Parquet table folder written by the pipeline, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def read_parquet_table_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Like ``read_parquet_table``; a folder that does not exist yet reads as an empty table."""
    try:
        return read_parquet_table(spark, path, schema)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "Path does not exist" not in str(exc):
            raise
        return spark.createDataFrame([], schema)
