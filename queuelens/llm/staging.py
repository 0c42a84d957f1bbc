"""Tables written between the steps of an operator.

Steps that are read more than once, and every iteration of a loop, are written
to the shared work folder (``spark.checkpoint.dir``) and read back.  That cuts
the lineage, and a lost executor costs only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from queuelens.util import fresh_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's shared work folder and read it back."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a dataset folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
