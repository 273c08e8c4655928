"""Mixing documents to target sizes per source.

Sources may overlap: a document can belong to several, and then counts for one of them each
time it is taken. Documents are first added up by membership pattern (their set of sources).
A min-cost flow then routes each pattern's words to the sources' targets; taking a pattern's
documents once more costs more each time, so repeats are spread as evenly as the targets
allow. At last, documents are chosen within each pattern in a seeded order.

Only the pattern and source totals reach the Spark driver: their number depends on how many
sources there are, not on the number of documents.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from valora.llm.storage import small_table, stored

# Order values have 60 bits; targets are located in them 10 bits at a time.
ORDER_BITS, STEP_BITS, STEPS = 60, 10, 2


def capped_shares(sizes: dict, weights: dict, total: float, most: float) -> dict:
    """Split ``total`` by ``weights``; a share stops at ``most`` times its size, the excess is split again."""
    free, left = {k for k in sizes if sizes[k] > 0 and weights[k] > 0}, total
    shares = {k: 0.0 for k in sizes}
    while free:
        weight = sum(weights[k] for k in free)
        full = {k for k in free if left * weights[k] / weight >= most * sizes[k]}
        if not full:
            return shares | {k: left * weights[k] / weight for k in free}
        shares |= {k: float(most * sizes[k]) for k in full}
        left -= sum(shares[k] for k in full)
        free -= full
    return shares


def route(patterns: list[tuple[tuple, int]], targets: dict, passes: int) -> list[dict]:
    """Words of each pattern (sources, size) that go to each source: a min-cost flow.

    The ``p``-th pass over a pattern costs ``p`` a word. Successive cheapest paths: a source
    short of words takes them from the pattern with the fewest passes so far, directly or
    by handing on patterns between sources.
    """
    flows = [dict.fromkeys(sources, 0) for sources, _ in patterns]
    used = [0] * len(patterns)
    of = {}
    for i, (sources, _) in enumerate(patterns):
        for s in sources:
            of.setdefault(s, []).append(i)
    for source, target in targets.items():
        short = round(target)
        while short > 0:
            # Breadth-first over sources; came[s] = (previous source, pattern handed over).
            came, queue, best = {source: None}, [source], None
            for s in queue:
                for i in of.get(s, ()):
                    size = patterns[i][1]
                    if used[i] < passes * size and (best is None or used[i] // size < best[0]):
                        best = (used[i] // size, i, s)
                    for other, flow in flows[i].items():
                        if flow > 0 and other not in came:
                            came[other] = (s, i)
                            queue.append(other)
            if best is None:
                break
            _, i, s = best
            moved, path, at = min(short, patterns[i][1] - used[i] % patterns[i][1]), [], s
            while came[at]:
                path.append((came[at][0], came[at][1], at))
                moved, at = min(moved, flows[came[at][1]][at]), came[at][0]
            flows[i][s] += moved
            used[i] += moved
            for taker, pattern, giver in path:
                flows[pattern][giver] -= moved
                flows[pattern][taker] += moved
            short -= moved
    return flows


def _cut_orders(rows: DataFrame, cuts: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
    """For each cut (id, pattern, words): where in the order that many words end.

    A histogram of the leading bits finds the range that holds the cut, a second one splits
    that range, and the few documents left in it are added up one by one. Documents below the
    first value returned stay under the cut; the second is the place of one later document
    that fills the gap best (-1: none does).
    """
    spark, per_cut = rows.sparkSession, Window.partitionBy("cut")
    below = {cut: (0, -1) for cut, _, words in cuts if words == 0}
    at = [(cut, pattern, 0, words) for cut, pattern, words in cuts if words > 0]
    if not at:
        return below

    def near() -> DataFrame:
        table = small_table(spark, at, "cut int, _pattern int, prefix long, rest long")
        return rows.withColumn("prefix", F.shiftright("_order", known)).join(F.broadcast(table), ["_pattern", "prefix"])

    known = ORDER_BITS
    for _ in range(STEPS):
        ranges = near().groupBy("cut", "_pattern", "rest", F.shiftright("_order", known - STEP_BITS).alias("prefix")) \
            .agg(F.sum("_size").alias("words")).withColumn("upto", F.sum("words").over(per_cut.orderBy("prefix")))
        at = [(r.cut, r._pattern, r.prefix, r.rest - r.upto + r.words)
              for r in ranges.where("upto - words < rest and rest <= upto").collect()]
        known -= STEP_BITS
    last = {r.cut: r for r in near().withColumn("upto", F.sum("_size").over(per_cut.orderBy("_order")))
            .where("upto <= rest").groupBy("cut").agg(F.max("_order").alias("order"), F.max("upto").alias("words")).collect()}
    ends = [(cut, pattern, last[cut].order + 1, rest - last[cut].words) if cut in last else (cut, pattern, prefix << known, rest)
            for cut, pattern, prefix, rest in at]
    gaps = rows.join(F.broadcast(small_table(spark, ends, "cut int, _pattern int, below long, gap long")), "_pattern") \
        .where("_order >= below and abs(gap - _size) < gap") \
        .groupBy("cut").agg(F.min(F.struct(F.abs(F.col("gap") - F.col("_size")), "_order")).alias("best"))
    extra = {r.cut: r.best._order for r in gaps.collect()}
    return below | {cut: (order, extra.get(cut, -1)) for cut, _, order, _ in ends}


def pattern_key(sources: Column) -> Column:
    """A text naming a set of sources; a null source is one of its own."""
    return F.to_json(F.struct(F.array_sort(F.array_distinct(sources)).alias("s")))


def order_value(columns: Iterable[str], seed: int) -> Column:
    """A seeded pseudo-random place for a row, the same wherever and whenever it is computed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in columns]), 64 - ORDER_BITS)


def plan_mixture(sized: DataFrame, weigh, total_share: float, passes: int) -> tuple[DataFrame, dict, dict]:
    """Decide what to take from ``sized`` (``_sources`` array, ``_size``, ``_order``).

    ``weigh`` maps the list of sources to their weights. Returns the plan (``_key``, ``_cuts``), the
    source sizes and the targets.
    """
    spark = sized.sparkSession
    keyed = sized.select(pattern_key(F.col("_sources")).alias("_key"), "_sources", "_size", "_order")
    totals = keyed.groupBy("_key").agg(F.first("_sources").alias("sources"), F.sum("_size").alias("size")).collect()
    patterns = sorted(((r._key, tuple(dict.fromkeys(r.sources)), int(r.size)) for r in totals), key=lambda p: p[0])
    sizes: dict = {}
    for _, sources, size in patterns:
        for s in sources:
            sizes[s] = sizes.get(s, 0) + size
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    targets = capped_shares(sizes, weigh(names), total_share * sum(size for *_, size in patterns), passes)
    full = [(i, sources, size) for i, (_, sources, size) in enumerate(patterns) if size > 0]
    flows = route([(sources, size) for _, sources, size in full], {s: targets[s] for s in names}, passes)
    cuts, ends = [], []
    for (i, _, size), flow in zip(full, flows):
        upto = 0
        for source, words in flow.items():
            if words > 0:
                upto += words
                cuts.append((len(cuts), i, upto % size))
                ends.append((i, upto // size, source))
    index = small_table(spark, [(key, i) for i, (key, *_) in enumerate(patterns)], "_key string, _pattern int")
    orders = _cut_orders(keyed.join(F.broadcast(index), "_key"), cuts) if cuts else {}
    plan: dict[str, list] = {key: [] for key, *_ in patterns}
    for cut, (i, whole, source) in enumerate(ends):
        below, extra = orders[cut]
        plan[patterns[i][0]].append({"whole": whole, "below": below, "extra": extra, "source": source})
    return (small_table(spark, list(plan.items()),
                        "_key string, _cuts array<struct<whole: int, below: long, extra: long, source: string>>"),
            sizes, targets)


def with_takes(docs: DataFrame, plan: DataFrame, sources: Column, order: Column, passes: int) -> DataFrame:
    """Add ``taken_for``: the source each copy of a document is taken for, one entry a copy."""
    def owner(p: Column) -> Column:
        reached = F.filter("_cuts", lambda c: (c["whole"] > p) | ((c["whole"] == p) & (
            (F.col("_order") < c["below"]) | (F.col("_order") == c["extra"]))))
        return F.slice(F.transform(reached, lambda c: c["source"]), 1, 1)

    # One plan row per membership pattern.
    return docs.withColumns({"_key": pattern_key(sources), "_order": order}).join(F.broadcast(plan), "_key", "left") \
        .withColumn("taken_for", F.flatten(F.transform(F.sequence(F.lit(0), F.lit(passes - 1)), owner))) \
        .drop("_key", "_order", "_cuts")


def mix_sources(docs: DataFrame, weigh, total_share: float = 1.0, passes: int = 2, seed: int = 0,
                sources: Column | None = None, text: str = "text") -> tuple[DataFrame, dict, dict]:
    """Take documents so that each source's words come near its target.

    ``weigh`` gives the weights for the sorted list of sources; the targets share ``total_share`` of
    all words and none exceeds ``passes`` times its source. ``sources`` is an array column (by
    default the column ``source`` alone). Returns the documents with ``n_words`` and ``taken_for``
    (one entry per copy taken, so its size is the number of copies), the source sizes and the
    targets.

    A null source is a source, a null text has no words, and a document without words may be taken
    but adds nothing. Rows equal in all columns share one place in the order and are taken together.
    An empty table gives an empty result. Columns named ``n_words`` or ``taken_for`` are replaced.
    """
    docs = docs.drop("n_words", "taken_for")
    sources = F.array("source") if sources is None else sources
    order = order_value(docs.columns, seed)
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sized = stored(docs.select(sources.alias("_sources"), size.alias("_size"), order.alias("_order")), "mixing")
    plan, sizes, targets = plan_mixture(sized, weigh, total_share, passes)
    return with_takes(docs.withColumn("n_words", size), plan, sources, order, passes), sizes, targets
