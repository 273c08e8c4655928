"""Intermediate tables in the shared checkpoint folder, and small tables made by the Spark driver."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.session import scratch_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back.

    Later steps then start from files that outlive an executor, and read them as often as
    they need without repeating the work.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A few rows held by the Spark driver as a table that needs no Python on executors."""
    row = T.StructType.fromDDL(schema)
    text = json.dumps([dict(zip(row.names, values)) for values in rows])
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(text), T.ArrayType(row))))
