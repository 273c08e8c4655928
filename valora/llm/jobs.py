"""Corpus jobs: each takes ``(spark, data_dir)``, reads whole tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valora.llm import chat, decontamination, mixing, neardup, pagetext, quality, repeatedlines, sharding, suffixmodel, urlfilter, vectorsearch, whitening
from valora.llm.storage import small_table, stored
from valora.sources.tables import read_table

SHARDS = 8
# The mix holds half as many words again as the corpus; no source is read more than twice.
MIX_SHARE, MIX_PASSES = 1.5, 2


def source_weights(names: list) -> dict:
    """Weights 3, 1, 2, repeating over the sorted sources."""
    return {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with the size and the target of its source."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    mixed, sizes, targets = mixing.mix_sources(docs, source_weights, MIX_SHARE, MIX_PASSES)
    table = small_table(spark, [(s, int(sizes[s]), float(targets[s])) for s in sizes],
                        "_source string, source_size long, target double")
    # One row per source.
    return mixed.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", F.col("n_words").alias("size"), "source_size", "target",
        (F.size("taken_for") * F.col("n_words")).alias("taken"), "source")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document, with its size in bytes (plus one) and a checksum of its text.

    Shard sizes differ by one row at most, so ``law`` is ``rows`` and there is no ``grown_shard``.
    """
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.assign_shards(stored(digests, "digests"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted texts."""
    read_back = chat.format_conversations(turns).select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        chat.parsed_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned"))
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(written, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stems from benchmark items, and from which."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.with_benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", decontamination.n_hit(F.col("hits")).alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("hits"), F.col("n_words")).alias("contaminated"), "hits", "hit_items")


def learned_quality(spark: SparkSession, data_dir: str) -> quality.TextClassifier:
    """A classifier of ``labels.quality``; a fifth of the labels, chosen by a checksum of the id, is left for testing."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train_classifier(read_table(spark, data_dir, "documents"), labels.where(~in_fold(5)))


def in_fold(folds: int) -> Column:
    """Whether a document is held out: one in ``folds`` by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == 0, F.lit(False))


# A document is good enough from this score on.
GOOD_SCORE = 0.3


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score and predicted label of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.with_quality_score(docs, learned_quality(spark, data_dir))
    return scored.select("doc_id", in_fold(5).alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    return pagetext.with_main_text(read_table(spark, data_dir, "pages").select("page_id", "url", "html")) \
        .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def find_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others, on a grid of 1/64.

    An embedding that is null or holds a null or non-finite component takes no part.
    """
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = read_table(spark, data_dir, "embeddings").where(finite).select("vec_id", grid.alias("vector"))
    return vectorsearch.top_matches(vectors, F.col("vec_id") % 20 == 0, k=20)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, and whether the document stands for it."""
    return neardup.near_duplicates(read_table(spark, data_dir, "documents")) \
        .select("doc_id", "n_shingles", "component_id", "kept")


def score_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a model of nine tenths of them, beside a unigram base."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", in_fold(10).alias("held_out"), "text")
    return suffixmodel.score_texts(docs, ~F.col("held_out"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier document has, and the numbers of those lines."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return repeatedlines.delete_repeated_lines(docs).select(
        "doc_id", "n_lines", F.size("deleted").alias("n_deleted"), "deleted", "text")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding in 32 uncorrelated components of variance 1, one row each, with how well the whole is whitened.

    Embeddings are taken on a grid of 1/64; the offset keeps grid numbers positive.
    """
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    rows, model = whitening.whitened(vectors, "embedding", components=32, cells=64, offset=1_000_000)
    n, shares, error = 0, [], 0.0
    if model is not None:
        n, shares = model.n, [float(v) / model.total_variance for v in model.variances]
        error = whitening.identity_error(rows, n, len(shares)) if shares else 0.0
    return rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit(shares).cast("array<double>"), F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


# Host and path of the urls that are allowed or blocked.
URL_RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
             ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def judge_page_urls(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Whether the url of every page is allowed, by rules for it or for its aliases.

    Aliases are the ``source`` and ``target`` of ``redirects`` and the canonical addresses that pages declare.
    """
    rules = small_table(pages.sparkSession, URL_RULES, urlfilter.RULES)
    links = redirects.select("source", "target").unionByName(urlfilter.declared_links(pages))
    return urlfilter.judge_urls(pages.select("page_id", "url"), rules, links).select(
        "row.page_id", "host", "path", "rule", "verdict")
