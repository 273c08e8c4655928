"""Reproducible shuffling of rows into shards.

Rows get global numbers 0..n-1 that depend only on their content. A keyed permutation of
those numbers then decides shard and slot, so both can be computed from a row number (and
the row number from shard and slot) without looking at any other row.

The permutation is an alternating Feistel network on a grid of ``a * b >= n`` cells, with
``a`` near the square root of ``n``; numbers that leave ``0..n-1`` walk on along their cycle
until they are back inside. Everything is a Spark expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6
# Upper bound of the cycle walk. Fewer than a = ceil(sqrt(n)) cells lie outside 0..n-1, so below
# n = 1,024 no walk is longer; above, a walk of this length has a chance under n ** (-WALK / 2).
WALK = 32
# Leading hash bits that name a bucket of rows; the offset table has one row per bucket.
BUCKET_BITS = 14


def grid(n: Column) -> tuple[Column, Column]:
    """Rows and columns of the grid for ``n`` numbers."""
    a = F.greatest(F.ceil(F.sqrt(n.cast("double"))), F.lit(1)).cast("long")
    return a, F.greatest(F.ceil(n / a), F.lit(1)).cast("long")


def _round(x: Column, r: Column, a: Column, b: Column, seed: int, sign: int) -> Column:
    """One round: move the grid row by a hash of the grid column, or the other way round."""
    low = F.pmod(x, b)
    high = ((x - low) / b).cast("long")
    return F.when(r % 2 == 0, F.pmod(high + sign * F.pmod(F.xxhash64(F.lit(seed), r, low), a), a) * b + low) \
        .otherwise(high * b + F.pmod(low + sign * F.pmod(F.xxhash64(F.lit(seed), r, high), b), b))


def _walk(x: Column, n: Column, a: Column, b: Column, seed: int, forward: bool) -> Column:
    order = F.sequence(F.lit(0), F.lit(ROUNDS - 1)) if forward else F.sequence(F.lit(ROUNDS - 1), F.lit(0))

    def permuted(y: Column) -> Column:
        return F.aggregate(order, y, lambda z, r: _round(z, r, a, b, seed, 1 if forward else -1))

    return F.aggregate(F.sequence(F.lit(0), F.lit(WALK)), F.lit(-1).cast("long"), lambda y, i:
                       F.when((i > 0) & (y < n), y).otherwise(permuted(F.when(i == 0, x).otherwise(y))))


def permuted_position(number: Column, n: Column, a: Column, b: Column, seed: int) -> Column:
    """Position (0..n-1) of row ``number`` in the shuffled order of ``n`` rows; ``a`` and ``b`` from :func:`grid`.

    Pass columns that exist in the table: an expression would be evaluated again in every round.
    """
    return _walk(number, n, a, b, seed, True)


def original_number(position: Column, n: Column, a: Column, b: Column, seed: int) -> Column:
    """Row number that :func:`permuted_position` puts at ``position``."""
    return _walk(position, n, a, b, seed, False)


def with_row_numbers(rows: DataFrame, number: str = "row_number", total: str = "n_rows") -> DataFrame:
    """Add global row numbers 0..n-1 and the number of rows.

    Numbers follow a hash of all columns: equal tables get equal numbers however they are
    partitioned, and rows equal in every column are interchangeable. Rows are counted per
    bucket of the hash first, so each bucket is numbered on its own and no task sees them all.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])) \
        .withColumn("_bucket", F.shiftrightunsigned("_hash", 64 - BUCKET_BITS).cast("int"))
    everything = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_in_bucket")) \
        .select("_bucket", F.coalesce(F.sum("_in_bucket").over(before), F.lit(0)).alias("_offset"),
                F.sum("_in_bucket").over(everything).alias(total))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy("_hash"))
    # At most 2 ** BUCKET_BITS rows are broadcast.
    return hashed.withColumn("_within", within).join(F.broadcast(offsets), "_bucket") \
        .withColumn(number, F.col("_offset") + F.col("_within") - 1) \
        .drop("_hash", "_bucket", "_within", "_offset")


def assign_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (0..shards-1) and ``slot`` (gapless from 0 within the shard).

    Shard sizes differ by one row at most. The result depends on the rows' content, the seed
    and the number of shards only. Nulls, empty texts and repeated rows are rows like any
    other; an empty table stays empty. Columns named ``shard`` or ``slot`` are replaced.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    rows = rows.drop("shard", "slot")
    a, b = grid(F.col("_n"))
    walked = permuted_position(F.col("_number"), F.col("_n"), F.col("_a"), F.col("_b"), seed)
    position = F.when(F.col("_position") < F.col("_n"), F.col("_position")) \
        .otherwise(F.raise_error(F.lit("a cycle walk did not end")).cast("long"))
    return with_row_numbers(rows, "_number", "_n").withColumns({"_a": a, "_b": b}).withColumn("_position", walked) \
        .withColumn("slot", position) \
        .withColumns({"shard": (F.col("slot") % shards).cast("int"), "slot": F.floor(F.col("slot") / shards).cast("long")}) \
        .drop("_number", "_n", "_a", "_b", "_position")
