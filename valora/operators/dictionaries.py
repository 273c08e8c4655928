"""Value dictionaries: rank codes fitted on one table and applied unchanged to others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.operators.positions import with_global_position


def fit_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """``(column, value, code)``: the 0-based rank of each value among its column's sorted distinct values.

    Texts sort by their bytes, numbers by size; nulls have no code.
    """
    types = dict(df.dtypes)
    cells = F.array(*[F.struct(
        F.lit(c).alias("column"), (F.lit(None) if types[c] == "string" else F.col(c)).cast("double").alias("size"),
        F.col(c).cast("string").alias("value")) for c in columns])
    values = df.select(F.inline(cells)).where(F.col("value").isNotNull()).distinct()
    ranked, _ = with_global_position(values, ["column", "size", "value"])
    firsts = ranked.groupBy("column").agg(F.min("pos").alias("first"))
    return ranked.join(F.broadcast(firsts), "column") \
        .select("column", "value", (F.col("pos") - F.col("first")).cast("int").alias("code"))


def save_dictionary(dictionary: DataFrame, path: str) -> DataFrame:
    """Write a dictionary to a new folder and return it as read back from there."""
    dictionary.write.parquet(path)
    return dictionary.sparkSession.read.parquet(path)


def apply_dictionary(df: DataFrame, dictionary: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_code`` for each column; a value that the dictionary lacks gets null."""
    for c in columns:
        codes = dictionary.where(F.col("column") == c).select(F.col("value").alias("_value"), F.col("code").alias(f"{c}_code"))
        df = df.join(codes, F.col(c).cast("string") == F.col("_value"), "left").drop("_value")
    return df
