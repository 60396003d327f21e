"""How texts and intermediate results travel between Spark and Python."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_BATCH = 1000


def free_name(df: DataFrame, base: str) -> str:
    """``base``, with underscores in front until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base = "_" + base
    return base


def small_batches(spark: SparkSession) -> None:
    """Hand Python at most ``ROWS_PER_BATCH`` rows at a time in this session.

    Texts can be long: ten thousand of them, Spark's usual batch, may not fit into a worker.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= ROWS_PER_BATCH:
        spark.conf.set(name, str(ROWS_PER_BATCH))
