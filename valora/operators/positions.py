"""Row numbers and row layouts of whole tables, without gathering a table in one task.

A window ``row_number()`` without ``partitionBy`` moves every row into a single
partition. Here rows are range-partitioned and sorted once and written to the
checkpoint folder; a row's number is its place in its slice plus the rows of all
earlier slices. Only the slice sizes (as many as there are shuffle partitions)
reach the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.session import scratch_dir

ROWS_PER_PARTITION = 250_000
# monotonically_increasing_id holds the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def with_global_position(df: DataFrame, order: list[str], weight: str | None = None,
                         pos_col: str = "pos") -> tuple[DataFrame, int]:
    """Number rows 0.. in ``order`` (which must be unique); returns the frame and the total.

    With ``weight`` the position is the running total of the weights of all
    earlier rows (the rank of a row's first copy when weights are counts), and
    the total is the sum of weights.
    """
    spark = df.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(slices, *order).sortWithinPartitions(*order) \
        .withColumn("_place", F.monotonically_increasing_id())
    path = scratch_dir(spark, "ordered")
    placed.write.parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn("_slice", F.shiftright("_place", PLACE_BITS))
    size = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    sizes = {r["_slice"]: r["n"] or 0 for r in rows.groupBy("_slice").agg(F.sum(size).alias("n")).collect()}
    starts, total = [], 0
    for s in range(max(sizes, default=0) + 1):
        starts.append(total)
        total += sizes.get(s, 0)
    if weight:
        earlier = Window.partitionBy("_slice").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
        within = F.coalesce(F.sum(size).over(earlier), F.lit(0))
    else:
        within = F.col("_place") - F.shiftleft("_slice", PLACE_BITS)
    start = F.get(F.array(*[F.lit(s).cast("long") for s in starts]), F.col("_slice").cast("int"))
    return rows.withColumn(pos_col, start + within).drop("_place", "_slice"), total


def fixed_layout(df: DataFrame, key: str, rows_per_partition: int = ROWS_PER_PARTITION, least: int = 8) -> DataFrame:
    """Spread rows by a hash of ``key`` and sort each partition by it.

    The layout follows from the rows alone, however the input was partitioned, so
    an algorithm that samples or sums by partition gives the same result each time.
    """
    partitions = max(least, -(-df.count() // rows_per_partition))
    return df.repartition(partitions, key).sortWithinPartitions(key)
