"""shelfline: grocery product-search results to clean, audited price tables, on Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame to
DataFrame steps), ``sources`` (readers, landed payloads, table writes),
``plans`` (jobs and one function per report) and ``streaming`` (restartable
incremental jobs).
"""

__version__ = "0.1.0"
