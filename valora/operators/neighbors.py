"""Exact and approximate k-nearest-neighbour classification on DataFrames.

MLlib has no kNN classifier, and comparing every query with every training row
does not scale. The exact search cuts the feature space into cells of about
``CELL_ROWS`` training rows, by the medians of a small sample. Each query first
meets the rows of its own cell: the k-th nearest of them bounds how far a nearer
row can be. Then it meets the rows of the other cells within that distance, which
makes the answer exact after two passes however unevenly the rows lie.

The approximate search is one grid join over the two widest feature dimensions.
Training rows with identical feature vectors are first reduced to their ``k``
smallest ids, so a heavily repeated vector (one key holding a large share of rows)
adds at most ``k`` candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Training rows in a cell, about. The sample that places the cuts holds CELL_SAMPLE of them, MOST_SAMPLED in all at
# most: beyond that, cells hold more rows. Every row is searched, whether sampled or not.
CELL_ROWS, CELL_SAMPLE, MOST_SAMPLED = 800, 32, 400_000
# Distances held at a time, few enough for a processor's cache.
BLOCK = 100_000
# Cell side of the approximate search, in start radiuses of the exact one.
APPROX_WIDTH = 2.0


def _dedupe_vectors(train: DataFrame, features: list[str], id_col: str, k: int) -> DataFrame:
    w = Window.partitionBy(*features).orderBy(id_col)
    return train.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def _spread(df: DataFrame, features: list[str]) -> dict:
    row = df.agg(*[(F.max(c) - F.min(c)).alias(c) for c in features]).first()
    return {c: float(row[c] or 0.0) for c in features}


def _candidates(queries: DataFrame, train: DataFrame, features: list[str], grid: list[str], r: float,
                id_col: str, label_col: str) -> DataFrame:
    """Training rows in the query's grid cell or a neighbouring one, with the squared distance."""
    import itertools

    cells = [F.floor(F.col(g) / F.lit(r)).alias(f"_c{i}") for i, g in enumerate(grid)]
    t = train.select(F.col(id_col).alias("_tid"), F.col(label_col).alias("_label"),
                     *[F.col(c).alias(f"_t_{c}") for c in features], *cells)
    offsets = F.array(*[F.struct(*[F.lit(d).alias(f"d{i}") for i, d in enumerate(combo)])
                        for combo in itertools.product((-1, 0, 1), repeat=len(grid))])
    q = queries.select(F.col(id_col).alias("_qid"), *[F.col(c).alias(f"_q_{c}") for c in features],
                       *[F.floor(F.col(g) / F.lit(r)).alias(f"_qc{i}") for i, g in enumerate(grid)],
                       F.explode(offsets).alias("_o"))
    q = q.select("*", *[(F.col(f"_qc{i}") + F.col(f"_o.d{i}")).alias(f"_c{i}") for i in range(len(grid))])
    joined = q.join(t, [f"_c{i}" for i in range(len(grid))])
    dist2 = reduce(lambda a, b: a + b, [(F.col(f"_q_{c}") - F.col(f"_t_{c}")) ** 2 for c in features])
    return joined.select("_qid", "_tid", "_label", dist2.alias("_d2"))


def _top_k(cands: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("_qid").orderBy("_d2", "_tid")
    return cands.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)


def _vote(top: DataFrame) -> DataFrame:
    votes = top.groupBy("_qid", "_label").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("_qid").orderBy(F.desc("_n"), F.asc("_label"))
    return votes.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1) \
        .select("_qid", F.col("_label").alias("prediction"))


def _start_radius(train: DataFrame, spread: dict, grid: list[str], n_train: int, k: int) -> float:
    """A radius whose 3 x 3 cell block holds about ``8 k`` training rows where most rows lie.

    The density is that of the box between the 10% and 90% quantiles of both grid
    features, so a few far-off values don't widen the cells.
    """
    ends = train.agg(*[F.percentile_approx(F.col(g).cast("double"), [0.1, 0.9]).alias(f"_{i}") for i, g in enumerate(grid)]).first()
    sides = [(e[1] - e[0] if e else 0.0) or spread[g] or 1e-9 for e, g in zip(ends, grid)]
    return max((sides[0] * sides[1] * 8.0 * k / max(0.64 * n_train, 1)) ** 0.5 / 3.0, 1e-6)


class Cells:
    """Feature space cut in two again and again, each time across the widest side of a sample.

    Every cell holds at least ``least`` rows of the sample.
    """

    def __init__(self, sample: np.ndarray, rows: int, least: int):
        self.cuts: list[tuple[int, float, int, int] | None] = []
        self._grow(sample, rows, least)

    def _grow(self, sample: np.ndarray, rows: int, least: int) -> int:
        node = len(self.cuts)
        self.cuts.append(None)
        if len(sample) > rows:
            for side in np.argsort(-np.ptp(sample, axis=0), kind="stable").tolist():
                values = np.sort(sample[:, side])
                middle = values[len(values) // 2]
                # With many equal values in the middle, the cut can only be before or after them.
                after = values[np.searchsorted(values, middle, "right"):][:1].tolist()
                cut = min([middle, *after], key=lambda c: abs(2 * np.searchsorted(values, c) - len(values)))
                below = sample[:, side] < cut
                if least <= below.sum() <= len(sample) - least:
                    self.cuts[node] = (side, float(cut), self._grow(sample[below], rows, least),
                                       self._grow(sample[~below], rows, least))
                    break
        return node

    def reached(self, points: np.ndarray, reach: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each cell with the points that lie in it or within the squared distance ``reach`` of it."""
        # Rounding must not hide a row at exactly that distance.
        reach = reach * (1 + 1e-9)
        todo = [(0, np.arange(len(points)), np.zeros_like(points))]
        while todo:
            node, at, gaps = todo.pop()
            if not len(at):
                continue
            if self.cuts[node] is None:
                yield node, at
                continue
            side, cut, low, high = self.cuts[node]
            off = points[at, side] - cut
            across = gaps.copy()
            across[:, side] = off * off
            near = across.sum(axis=1) <= reach[at]
            for child, inside in ((low, off < 0), (high, ~(off < 0))):
                here = inside | near
                todo.append((child, at[here], np.where(inside[:, None], gaps, across)[here]))


def _matrix(rows: pa.RecordBatch | pa.Table, features: list[str]) -> np.ndarray:
    return np.stack([rows[c].to_numpy(zero_copy_only=False) if isinstance(rows, pa.RecordBatch) else rows[c].to_numpy()
                     for c in features], axis=1)


def _into_cells(df: DataFrame, cells: Cells, features: list[str]) -> DataFrame:
    """Rows with their ``_cell``; those that have one already, once for each other cell within ``_reach``."""
    names = [c for c in df.columns if c != "_cell"]
    again = "_cell" in df.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reach = batch["_reach"].to_numpy() if again else np.full(len(batch), -1.0)
            home = batch["_cell"].to_numpy() if again else np.full(len(batch), -1)
            rows, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
            for cell, at in cells.reached(_matrix(batch, features), reach):
                rows.append(at[home[at] != cell])
                found.append(np.full(len(rows[-1]), cell, np.int32))
            placed = batch.select(names).take(pa.array(np.concatenate(rows)))
            yield pa.RecordBatch.from_arrays([*placed.columns, pa.array(np.concatenate(found))], names=[*names, "_cell"])

    return df.mapInArrow(place, T.StructType([*df.select(*names).schema, T.StructField("_cell", T.IntegerType())]))


def _nearest_step(features: list[str], k: int, near_type: pa.DataType) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Each query of a cell with its ``k`` nearest training rows there, none farther than ``_reach``."""
    def compare(queries: pa.Table, train: pa.Table) -> pa.Table:
        train = train.sort_by("_tid").combine_chunks()
        asked, rows, limit = _matrix(queries, features), _matrix(train, features), queries["_reach"].to_numpy()
        sizes, reach, chosen, distances = [], [], [], []
        step = max(1, BLOCK // max(1, len(rows)))
        for at in range(0, len(asked), step):
            some = asked[at:at + step]
            d2 = np.zeros((len(some), len(rows)))
            for i in range(len(features)):
                gap = some[:, i, None] - rows[None, :, i]
                d2 += gap * gap
            most = limit[at:at + step]
            # Within a known reach there are few rows to sort.
            if len(rows) > k and np.isinf(most).any():
                most = np.minimum(most, np.partition(d2, k - 1, axis=1)[:, k - 1])
            query, row = np.nonzero(d2 <= most[:, None])
            far = d2[query, row]
            order = np.lexsort((row, far, query))
            kept = order[np.arange(len(order)) - np.searchsorted(query, query) < k]
            sizes.append(np.bincount(query[kept], minlength=len(some)))
            reach.append(np.where(sizes[-1] < k, np.inf, most))
            chosen.append(row[kept])
            distances.append(far[kept])
        picked = train.take(pa.array(np.concatenate(chosen or [np.zeros(0, np.int64)])))
        parts = [pa.array(np.concatenate(distances or [np.zeros(0)])), *(picked[c].combine_chunks() for c in ("_tid", "_label"))]
        near = pa.StructArray.from_arrays([p.cast(f.type) for p, f in zip(parts, near_type)], fields=list(near_type))
        ends = pa.array(np.concatenate([[0], np.cumsum(np.concatenate(sizes or [np.zeros(0, np.int64)]))]), pa.int32())
        found = queries.set_column(queries.column_names.index("_reach"), "_reach", pa.array(np.concatenate(reach or [np.zeros(0)])))
        return found.append_column("near", pa.ListArray.from_arrays(ends, near))
    return compare


def _nearest(queries: DataFrame, train: DataFrame, features: list[str], k: int) -> DataFrame:
    """The queries with an array ``near`` of the nearest training rows in their cell, and ``_reach``, the farthest's distance."""
    from pyspark.sql.pandas.types import to_arrow_type

    near = T.StructType([T.StructField("_d2", T.DoubleType()), *train.select("_tid", "_label").schema])
    schema = T.StructType([*queries.schema, T.StructField("near", T.ArrayType(near))])
    return queries.groupBy("_cell").cogroup(train.groupBy("_cell")) \
        .applyInArrow(_nearest_step(features, k, to_arrow_type(near)), schema)


def knn_classify(train: DataFrame, queries: DataFrame, features: list[str], k: int = 5, id_col: str = "id",
                 label_col: str = "label", work_dir: str | None = None) -> DataFrame:
    """Majority label of the ``k`` nearest training rows (Euclidean; distance ties by smaller id;
    vote ties by smaller label). Returns ``(id_col, prediction)`` for every query.

    Rows without a value in every feature have no distance and take no part. The
    reduced training rows and what the first pass found are written to ``work_dir``
    (by default below the session's checkpoint folder).
    """
    from valora.session import scratch_dir

    spark = train.sparkSession
    work = work_dir or scratch_dir(spark, "knn")
    values = [F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)]
    names = [f"_f{i}" for i in range(len(features))]
    _dedupe_vectors(train.dropna(subset=features), features, id_col, k) \
        .select(F.col(id_col).alias("_tid"), F.col(label_col).alias("_label"), *values).write.mode("overwrite").parquet(f"{work}/train")
    rows = spark.read.parquet(f"{work}/train")
    n = rows.count()
    wanted = min(max(n * CELL_SAMPLE // CELL_ROWS, 1), MOST_SAMPLED)
    # A sample by hash, so that a rerun cuts the same cells.
    sample = rows.where(F.pmod(F.xxhash64("_tid", *names), F.lit(max(n, 1))) < wanted).select(*names).toArrow()
    cells = Cells(_matrix(sample, names), CELL_SAMPLE, k)
    placed = _into_cells(rows, cells, names)

    asked = queries.dropna(subset=features).select(F.col(id_col).alias("_qid"), *values, F.lit(float("inf")).alias("_reach"))
    _nearest(_into_cells(asked, cells, names), placed, names, k).write.mode("overwrite").parquet(f"{work}/near")
    first = spark.read.parquet(f"{work}/near")
    second = _nearest(_into_cells(first.drop("near"), cells, names), placed, names, k)
    found = first.select("_qid", "near").unionByName(second.select("_qid", "near")).select("_qid", F.inline("near"))
    return _vote(_top_k(found, k)).select(F.col("_qid").alias(id_col), F.col("prediction").cast("int").alias("prediction"))


def knn_classify_approx(train: DataFrame, queries: DataFrame, features: list[str], k: int = 5,
                        id_col: str = "id", label_col: str = "label", radius: float | None = None,
                        grid: list[str] | None = None) -> DataFrame:
    """One grid pass: neighbours are the nearest candidates found in the cells around a query.

    The cells shrink as training rows grow denser (unless ``radius`` is given), so the
    candidates per query stay level whatever the training size. Queries with no
    candidate get the most common training label.
    """
    spread = _spread(train, features)
    grid = grid or sorted(features, key=lambda c: -spread[c])[:2]
    reduced = _dedupe_vectors(train, features, id_col, k)
    r = radius or APPROX_WIDTH * _start_radius(train, spread, grid, train.count(), k)
    top = _top_k(_candidates(queries, reduced, features, grid, r, id_col, label_col), k)
    voted = _vote(top)
    majority = train.groupBy(label_col).agg(F.count(F.lit(1)).alias("n")) \
        .orderBy(F.desc("n"), F.asc(label_col)).first()
    default = majority[label_col] if majority else None
    out = queries.select(F.col(id_col).alias("_qid")).join(voted, "_qid", "left")
    return out.select(F.col("_qid").alias(id_col),
                      F.coalesce(F.col("prediction"), F.lit(default)).cast("int").alias("prediction"))
