"""Groups of near-duplicate texts: b-bit MinHash to find candidates, full shingle sets to confirm.

1. Every text becomes a set of hashed word shingles, and the set a row of minima. Bands of
   minima name buckets; the low bits of all minima are packed into a short signature.
2. Texts with equal sets are one class from here on, however many there are.
3. In each bucket, classes are compared with two of its members, by the bits their signatures share.
   Loosely similar ones make up a neighbourhood: links are only possible inside one. In a bucket that holds one
   neighbourhood and a few strangers, these are compared with all members. Buckets with more strangers go on as
   smaller buckets, named by further minima, until none is left.
4. Inside a neighbourhood the full sets are compared, in blocks of bounded volume. A block on its own
   reports no more links than it has members; two blocks, one link for each two groups of theirs that it joins.
5. Links make components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valora.llm.bytewords import WordHasher, byte_view, mix, steps
from valora.llm.components import connected_components
from valora.llm.storage import stored

# With 48 bands of 4 minima, two sets of similarity 0.75 share no bucket once in 80 million pairs.
BANDS, ROWS = 48, 4
MINIMA = BANDS * ROWS
# Bits kept of each minimum: a fraction 1 / 2 ** BITS of unequal minima agrees by chance.
BITS = 4
# Estimated similarity that makes two classes neighbours. The estimate's standard deviation is 0.04
# at most, so linked classes (0.75 or more) always pass.
NEAR = 0.5
# What is linked to a class this similar to a centre is the centre's neighbour as well.
SAFE = 0.75
# A bucket that is not worked off is dealt into smaller ones in so many ways, each by so many further minima.
# Linked classes stay together in more than one way on average, classes that are no neighbours mostly in fewer.
WAYS, FURTHER = 3, 2
# Members outside a bucket's largest group that are compared with all its members, at most (bits of a long).
STRANGERS = 60
# A neighbourhood with more sets or shingles than this is compared block by block (about).
BLOCK_SETS, BLOCK_SHINGLES = 200, 1_000_000

_SEEDS = np.random.default_rng(20_240_601).integers(1, 1 << 32, (2, MINIMA), dtype=np.uint32)
_FACTORS, _SHIFTS = _SEEDS[0] | np.uint32(1), _SEEDS[1]


def shingle_sets(hasher: WordHasher, texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted set of hashed shingles of each text.

    A text with fewer than ``words`` words has one shingle, all of them; one without words has none.
    """
    data, offsets = byte_view(texts)
    factors = mix(np.arange(1, words + 1, dtype=np.uint64)) | np.uint64(1)
    for i, j in steps(offsets):
        hashes, counts = hasher(data, offsets[i:j + 1])
        ends = np.cumsum(counts)
        runs = np.zeros(max(len(hashes) - words + 1, 0), dtype=np.uint64)
        for k in range(words):
            runs += hashes[k:len(runs) + k] * factors[k]
        runs = mix(runs)
        for n, end in zip(counts.tolist(), ends.tolist()):
            if n >= words:
                yield np.unique(runs[end - n:end - words + 1])
            else:
                yield mix((hashes[end - n:end] * factors[:n]).sum(keepdims=True, dtype=np.uint64) + np.uint64(n)) if n \
                    else np.zeros(0, np.uint64)


def set_digest(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mix(mix(shingles).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket names (sets x bands) and packed low bits (sets x longs) of non-empty sets."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.concatenate(([0], np.cumsum([len(s) for s in sets])[:-1]))
    minima = np.empty((MINIMA, len(sets)), dtype=np.uint64)
    for k in range(MINIMA):
        minima[k] = np.minimum.reduceat(values * _FACTORS[k] + _SHIFTS[k], starts)
    bands = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(sets), axis=1)
    for r in range(ROWS):
        bands = mix(bands + minima[r::ROWS])
    per_long = 64 // BITS
    low = (minima & np.uint64((1 << BITS) - 1)).reshape(MINIMA // per_long, per_long, len(sets))
    packed = (low << (np.arange(per_long, dtype=np.uint64) * np.uint64(BITS))[:, None]).sum(axis=1, dtype=np.uint64)
    return bands.T.copy().view(np.int64), packed.T.copy().view(np.int64)


def _lists(matrix: np.ndarray, empty: np.ndarray) -> pa.Array:
    """Rows of a matrix as lists, with an empty list wherever ``empty`` is set."""
    lengths = np.where(empty, 0, matrix.shape[1] if len(matrix) else 0)
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32()), pa.array(matrix.ravel()))


def _signature_step(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sizes, digests, bands, packed, waiting, held = [], [], [], [], [], 0

            def flush():
                if waiting:
                    names, bits = signatures(waiting)
                    bands.append(names)
                    packed.append(bits)
                    waiting.clear()

            for shingles in shingle_sets(hasher, batch["_text"], words):
                sizes.append(len(shingles))
                digests.append(set_digest(shingles) if len(shingles) else 0)
                if len(shingles):
                    waiting.append(shingles)
                    held += len(shingles)
                    if held > 100_000:
                        flush()
                        held = 0
            flush()
            none = np.array(sizes) == 0
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["row"], pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
                 _lists(np.concatenate(bands or [np.zeros((0, BANDS), np.int64)]), none),
                 _lists(np.concatenate(packed or [np.zeros((0, 1), np.int64)]), none)],
                names=["doc_id", "row", "n_shingles", "digest", "bands", "packed"])
    return sign


def estimated_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity from two packed signatures, corrected for chance agreement."""
    lowest = int("0001" * (64 // BITS), 2)

    def unequal(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        d = d.bitwiseOR(F.shiftrightunsigned(d, 1))
        return F.bit_count(d.bitwiseOR(F.shiftrightunsigned(d, 2)).bitwiseAND(F.lit(lowest))).cast("long")

    share = 1 - F.aggregate(F.zip_with(a, b, unequal), F.lit(0).cast("long"), lambda n, x: n + x) / MINIMA
    return (share - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _smaller_buckets(bucket: Column, packed: Column) -> Column:
    """Names of the buckets into which a bucket's member is dealt, by minima that the bucket's name chooses."""
    def low_bits(way: int, k: int) -> Column:
        at = F.pmod(F.xxhash64(bucket, F.lit(way), F.lit(k)), F.lit(MINIMA)).cast("int")
        long = F.get(packed, F.floor(at / (64 // BITS)).cast("int"))
        return F.call_function("shiftrightunsigned", long, at % (64 // BITS) * BITS).bitwiseAND(F.lit((1 << BITS) - 1))
    return F.array(*(F.xxhash64(bucket, F.lit(way), *(low_bits(way, k) for k in range(FURTHER))) for way in range(WAYS)))


def _place(group: str) -> Column:
    """An order of members by groups: the first and last of a bucket are of two groups, if it has two.

    It is the same in all buckets. Those of a large group then share their centres, and few pairs connect it.
    """
    return F.xxhash64(group).bitwiseXOR(F.shiftrightunsigned(F.xxhash64("digest"), 24))


def _unfinished(rest: DataFrame) -> DataFrame:
    """Members of buckets that hold two groups or more, with the bucket's largest group and its number of ``strangers`` to that."""
    largest = F.max(F.struct("n", "label"))
    buckets = rest.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n")).groupBy("bucket") \
        .agg(largest["label"].alias("largest"), (F.sum("n") - largest["n"]).alias("strangers")).where("strangers > 0")
    return rest.select("digest", "label", "packed", "bucket").join(buckets, "bucket")


def _like_strangers(members: DataFrame) -> DataFrame:
    """Pairs ``digest``, ``centre`` of strangers and the groups that have a loosely similar member in their bucket.

    All links between a bucket's groups have a stranger at one end, so these comparisons work it off. A stranger and a
    group make one pair for each bucket, however many members of the group are similar.
    """
    strangers = members.where("label <> largest").groupBy("bucket") \
        .agg(F.sort_array(F.collect_list(F.struct("digest", "label", "packed"))).alias("strangers"))

    def bit(stranger: Column, i: Column) -> Column:
        near = (stranger["label"] != F.col("label")) & (estimated_similarity(F.col("packed"), stranger["packed"]) >= NEAR)
        return F.when(near, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long"))

    similar = F.aggregate(F.transform("strangers", bit), F.lit(0).cast("long"), lambda bits, b: bits.bitwiseOR(b))
    groups = members.drop("strangers").join(strangers, "bucket") \
        .select("bucket", "label", F.col("strangers.digest").alias("strangers"), similar.alias("similar")).where("similar <> 0") \
        .groupBy("bucket", "label").agg(F.first("strangers").alias("strangers"), F.bit_or("similar").alias("similar"))
    found = F.filter("strangers", lambda _, i: F.call_function("shiftright", F.col("similar"), i).bitwiseAND(F.lit(1)) == 1)
    return groups.select(F.explode(found).alias("digest"), F.col("label").alias("centre"))


def neighbours(classes: DataFrame) -> DataFrame:
    """Pairs ``digest``, ``centre`` of loosely similar classes, or of one group of them, that connect whatever may be linked.

    ``classes`` has ``digest``, ``bands`` and ``packed``. In each bucket, all members are compared with two of them,
    its centres. A bucket is worked off when its other members are in one group, since links between them are inside it
    then, or when the few that are not have been compared with all. Until then, they are dealt into smaller buckets.
    """
    bits = classes.select("digest", "packed")
    others = bits.select(F.col("digest").alias("centre"), F.col("packed").alias("other"))
    members = classes.select("digest", F.explode("bands").alias("bucket"))
    centres = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by("digest", _place("digest")).alias("one"),
                                            F.max_by("digest", _place("digest")).alias("two")).where("n > 1")
    compared = stored(members.join(centres, "bucket"), "compared")
    candidates = compared.select("digest", F.explode(F.array("one", "two")).alias("centre")).where("digest <> centre").distinct()
    near = stored(candidates.join(bits, "digest").join(others, "centre").select(
        "digest", "centre", estimated_similarity(F.col("packed"), F.col("other")).alias("similarity"))
        .where(F.col("similarity") >= NEAR), "near")
    groups = connected_components(near.select("digest", "centre"))

    # Two centres are all it takes to compare three members with each other.
    safe = near.where(F.col("similarity") >= SAFE).select("digest", F.col("centre").alias("one"))
    rest = compared.where("n > 3 and digest <> one and digest <> two").join(safe, ["digest", "one"], "left_anti") \
        .join(groups.withColumnRenamed("node", "digest"), "digest", "left").join(bits, "digest") \
        .select("digest", "bucket", F.coalesce("label", "digest").alias("label"), "packed")
    found = []
    while True:
        unfinished = stored(_unfinished(rest), "unfinished")
        found.append(_like_strangers(unfinished.where(F.col("strangers") <= STRANGERS)))
        many = unfinished.where(F.col("strangers") > STRANGERS)
        if not many.head(1):
            break
        members = stored(many.select("digest", "label", "packed", F.explode(_smaller_buckets(F.col("bucket"), F.col("packed")))
                                     .alias("bucket")), "members")
        member = F.struct("digest", "label", "packed")
        centres = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min_by(member, _place("label")).alias("one"),
                                                F.max_by(member, _place("label")).alias("two")).where("one.label <> two.label")
        like_one, like_two = (estimated_similarity(F.col("packed"), F.col(f"{c}.packed")) for c in ("one", "two"))
        compared = stored(members.join(centres, "bucket").select(
            "digest", "label", "packed", "bucket", "n", F.col("one.digest").alias("one"), F.col("two.digest").alias("two"),
            F.col("one.label").alias("group_of_one"), F.col("two.label").alias("group_of_two"),
            like_one.alias("like_one"), like_two.alias("like_two")), "compared")
        found += [compared.where(F.col(f"like_{c}") >= NEAR).select("digest", c) for c in ("one", "two")]
        rest = compared.where("n > 3 and digest <> one and digest <> two") \
            .where((F.col("like_one") < SAFE) & (F.col("like_two") < SAFE)) \
            .withColumn("label", F.when(F.col("like_one") >= NEAR, F.col("group_of_one"))
                        .when(F.col("like_two") >= NEAR, F.col("group_of_two")).otherwise(F.col("label")))
    return reduce(DataFrame.union, found, groups.toDF("digest", "centre"))


def _spread(links: np.ndarray) -> Iterator[tuple[int, int]]:
    """Each node with the first node of its component."""
    unseen = np.ones(len(links), dtype=bool)
    for root in range(len(links)):
        if unseen[root]:
            unseen[root] = False
            front = [root]
            while front:
                node = front.pop()
                yield root, node
                new = np.flatnonzero(links[node] & unseen)
                unseen[new] = False
                front.extend(new.tolist())


def linked_pairs(sets: list[np.ndarray], percent: int, block: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect whatever full comparison connects.

    With sets of two blocks, links inside each are taken as known: only one is returned for each two groups joined.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(n), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], np.unique(column[shared], return_inverse=True)[1]
    common = np.zeros((n, n), dtype=np.float32)
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = max(1, min(8_192, 8_000_000 // n))
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        here = slice(*np.searchsorted(column, (at, at + width)))
        has = np.zeros((n, width), dtype=np.float32)
        has[owner[here], column[here] - at] = 1
        common += has @ has.T
    both = common.astype(np.int64)
    links = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    inside = block[:, None] == block[None, :]
    group = np.arange(n)
    if not inside.all():
        for root, node in _spread(links & inside):
            group[node] = root
        links |= group[:, None] == group[None, :]
    known = set()
    for root, node in _spread(links):
        if group[node] not in known:
            known.add(group[node])
            if node != root:
                yield root, node


def _compare_step(percent: int):
    def compare(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        digests, first = np.unique(table["digest"].to_numpy(), return_index=True)
        shingles, block = table["shingles"].combine_chunks(), table["block"].to_numpy()[first]
        pairs = [(digests[i], digests[j]) for i, j in
                 linked_pairs([shingles[int(i)].values.to_numpy() for i in first], percent, block)] if len(first) > 1 else []
        yield pa.RecordBatch.from_arrays([pa.array([int(p[k]) for p in pairs], pa.int64()) for k in (0, 1)], names=["a", "b"])
    return compare


def _set_step(words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            sets = pa.array([s.view(np.int64) for s in shingle_sets(hasher, batch["_text"], words)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["label"], batch["digest"], batch["blocks"], sets],
                                             names=["label", "digest", "blocks", "shingles"])
    return cut


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75, text: str = "text") -> DataFrame:
    """Components of near-duplicate documents.

    Returns ``doc_id``, ``row`` (a hash of id and text), ``n_shingles``, ``component`` (its number, null without
    shingles), ``component_id`` and ``kept`` for every row. Two documents are linked if their sets of ``words``-word shingles share ``percent`` percent
    of their union; ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept`` marks
    the document that has it.

    Null, empty and wordless texts have no shingles, are linked with nothing and kept. Rows
    repeating id and text are in one component and all marked alike. A null id is never the smallest;
    a component without any id has a null ``component_id``, and its rows are kept. An empty table gives
    no rows.
    """
    source = docs.select("doc_id", F.xxhash64("doc_id", text).alias("row"), F.col(text).cast("binary").alias("_text"))
    signed = stored(source.mapInArrow(
        _signature_step(words), "doc_id long, row long, n_shingles long, digest long, bands array<long>, packed array<long>"), "signed")
    classes = stored(signed.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.min("row").alias("row"), F.max("n_shingles").alias("n_shingles"),
        F.first("bands").alias("bands"), F.first("packed").alias("packed")), "classes")

    around = connected_components(neighbours(classes)).withColumnRenamed("node", "digest")

    grouped = around.join(classes.select("digest", "row", "n_shingles"), "digest")
    volumes = grouped.groupBy("label").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_SETS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    wanted = grouped.join(volumes, "label").select("row", "label", "digest", "blocks")
    block, other = F.pmod(F.hash("digest"), F.col("blocks")), F.col("other")
    sets = source.join(wanted, "row").select("label", "digest", "blocks", "_text").mapInArrow(
        _set_step(words), "label long, digest long, blocks int, shingles array<long>")
    pairs_of_blocks = sets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .select("label", F.least("block", other).alias("low"), F.greatest("block", other).alias("high"), "block", "digest", "shingles")
    links = pairs_of_blocks.groupBy("label", "low", "high").applyInArrow(_compare_step(percent), "a long, b long")
    linked = connected_components(links).withColumnRenamed("node", "digest")

    smallest = classes.select("digest", "doc_id").join(linked, "digest", "left") \
        .withColumn("label", F.coalesce("label", "digest"))
    components = smallest.join(smallest.groupBy("label").agg(F.min("doc_id").alias("component_id")), "label") \
        .select("digest", F.col("label").alias("component"), "component_id")
    found = signed.select("doc_id", "row", "n_shingles", "digest").join(components, "digest", "left") \
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
    return found.select("doc_id", "row", "n_shingles", "component", "component_id",
                        F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))


def one_of_each(docs: DataFrame, words: int = 5, percent: int = 75, text: str = "text") -> DataFrame:
    """The documents that stand for their near-duplicate component, each once, with all their columns.

    That is the row with the smallest ``doc_id``, then hash of id and text. Documents without words all stay, but a
    row repeating another's id and text goes.
    """
    found = near_duplicates(docs, words, percent, text)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnumbered"), "doc_id", "row"))
    stay = found.where("component is not null").groupBy("component").agg(first.alias("first")).select("first.row") \
        .unionByName(found.where("component is null").select("row").distinct())
    columns = [F.col(f"`{c}`") for c in docs.columns]
    return docs.select(F.xxhash64("doc_id", text).alias("row"), F.struct(*columns).alias("doc")).join(stay, "row") \
        .groupBy("row").agg(F.min("doc").alias("doc")).select("doc.*")
