"""Exact nearest vectors by inner product with vector approximations.

Every vector is first read as a few bits per component: the cell it lies in. From the cells
alone follow a lower and an upper bound of each score. Vectors whose upper bound is below the
k-th best lower bound are out; the rest are read exactly, in the order of their bounds, until no
bound left can beat the k-th best score.

Queries are worked off in blocks of bounded size that go to all tasks. Each task keeps its
own k best per query, so what is merged at the end does not grow with the number of vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.storage import small_table, stored
from valora.session import scratch_dir

FOUND = "query_id long, vec_id long, score long"


def _matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Rows of an integer list array of equal length as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dim)


class BestMatches:
    """The k best matches so far of a block of queries."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int, cell: int):
        self.query_ids, self.queries, self.k, self.cell = query_ids, queries, k, cell
        self.rough = queries.astype(np.float32)
        size = np.abs(queries).sum(axis=1, dtype=np.float64)
        # How far a score can lie from that of the cell's middle; the last term is for rounding.
        self.reach = size * ((cell - 1) / 2) + 1
        self.size = size
        self.rows = self.ids = self.scores = np.zeros(0, dtype=np.int64)
        self.floor = np.full(len(queries), -np.inf)

    def _take(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge exact scores in; ``floor`` becomes each query's k-th best score."""
        rows, ids, scores = (np.concatenate(pair) for pair in
                             ((self.rows, rows), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, rows))
        rows, ids, scores = rows[order], ids[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        self.floor[rows[place == self.k - 1]] = scores[place == self.k - 1]
        self.rows, self.ids, self.scores = (x[place < self.k] for x in (rows, ids, scores))

    def read(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Take in more vectors: first their cells, then exactly those that the bounds leave."""
        middle = (vectors // self.cell * self.cell + (self.cell - 1) / 2).astype(np.float32)
        reach = self.reach + 2e-5 * self.size * np.abs(middle).max(initial=0)
        near = self.rough @ middle.T
        floor = self.floor
        if len(ids) > self.k and np.isinf(floor).any():
            others = np.where(self.query_ids[:, None] == ids, -np.inf, near)
            floor = np.maximum(floor, -np.partition(-others, self.k - 1, axis=1)[:, self.k - 1] - reach)
        rows, cols = np.nonzero(near >= (floor - reach)[:, None])
        bounds = near[rows, cols] + reach[rows]
        other = self.query_ids[rows] != ids[cols]
        rows, cols, bounds = rows[other], cols[other], bounds[other]
        order = np.lexsort((-bounds, rows))
        rows, cols, bounds = rows[order], cols[order], bounds[order]
        while len(rows):
            # The most promising vectors of every query first; what can't reach its k-th best is never read.
            first = np.arange(len(rows)) - np.searchsorted(rows, rows) < 2 * self.k
            self._take(rows[first], ids[cols[first]],
                       np.einsum("ij,ij->i", self.queries[rows[first]], vectors[cols[first]]))
            left = ~first & (bounds >= self.floor[rows])
            rows, cols, bounds = rows[left], cols[left], bounds[left]


def _search_step(query_ids: np.ndarray, queries: np.ndarray, k: int, cell: int, rows_at_once: int):
    """The Arrow step that finds one block of queries' best vectors among a task's rows."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestMatches(query_ids, queries, k, cell)
        for batch in batches:
            for at in range(0, len(batch), rows_at_once):
                part = batch.slice(at, rows_at_once)
                best.read(part["vec_id"].to_numpy(), _matrix(part["vector"], queries.shape[1]).astype(np.int64))
        yield pa.RecordBatch.from_arrays([pa.array(query_ids[best.rows]), pa.array(best.ids), pa.array(best.scores)],
                                         names=["query_id", "vec_id", "score"])
    return search


def top_matches(vectors: DataFrame, is_query, k: int = 20, cell: int = 2, block: int = 2_048,
                rows_at_once: int = 2_048) -> DataFrame:
    """The ``k`` highest inner products of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``vector`` (integers, all of one length); ``is_query`` picks the rows
    that are queries. A query is not matched with its own id. Ties go to the smaller ``vec_id``;
    with fewer than ``k`` other vectors, all are returned. Rows with a null id, vector or component
    take no part, nor do vectors of another length than most. A row repeated with equal values
    counts once. An empty table gives no rows. ``block`` bounds the queries held by a task.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<long>").alias("vector")) \
        .where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
    table = stored(whole.distinct(), "vectors")
    lengths = table.groupBy(F.size("vector").alias("dim")).count().orderBy(F.desc("count"), "dim").head(1)
    dim = lengths[0].dim if lengths else 0
    table = table.where(F.size("vector") == dim)
    queries = table.where(is_query)
    blocks = max(1, -(-queries.count() // block))
    path = scratch_dir(spark, "matches")
    for i in range(blocks):
        part = queries.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(blocks)) == i).toArrow().combine_chunks()
        if len(part):
            step = _search_step(part["vec_id"].to_numpy(), _matrix(part["vector"].combine_chunks(), dim).astype(np.int64),
                                k, cell, rows_at_once)
            table.mapInArrow(step, FOUND).write.mode("append").parquet(path)
        else:
            small_table(spark, [], FOUND).write.mode("append").parquet(path)
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return spark.read.schema(FOUND).parquet(path).withColumn("rank", place).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")
