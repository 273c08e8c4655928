"""Streaming monitors over a prediction log.

The log is read as a file stream. Each log row counts once per ``log_id``
whenever it arrives, so late rows are included: a streaming ``dropDuplicates``
on ``log_id`` (state in the checkpoint) removes replays, and a keyed streaming
aggregation keeps the running figures. Results are published by
``foreachBatch``: the complete aggregate of each micro-batch replaces the
published snapshot, so a restart or a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valora.sources.tables import PREDICTION_LOG_SCHEMA, named_in


def read_log_stream(spark: SparkSession, folder: str, file_glob: str = "prediction_log.parquet",
                    schema: T.StructType = PREDICTION_LOG_SCHEMA, max_files: int | None = None) -> DataFrame:
    """The prediction log in ``folder`` (what matches ``file_glob``: files, or folders of them) as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(named_in(folder, file_glob))


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def append_log(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Append incoming log rows to a Parquet log table (exactly once through the checkpoint)."""
    _run(stream.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)


def survival_matrix_stream(stream: DataFrame) -> DataFrame:
    labelled = stream.where((F.col("model") == "survival") & F.col("label").isNotNull())
    unique = labelled.dropDuplicates(["log_id"])
    return unique.groupBy(F.col("label").cast("int").alias("label"),
                          F.col("prediction").cast("int").alias("prediction")).agg(F.count(F.lit(1)).alias("count"))


def publish_matrix(counts: DataFrame, out: str, classes: tuple = (0, 1)) -> None:
    """Publish the full class grid of counts, but only once every class has been predicted."""
    spark = counts.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], "label INT, prediction INT")
    full = grid.join(counts, ["label", "prediction"], "left") \
        .select("label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))
    predicted = counts.where(F.col("count") > 0).select("prediction").distinct().count()
    published = full if predicted >= len(classes) else full.limit(0)
    published.write.mode("overwrite").parquet(out)


def prediction_monitor(spark: SparkSession, folder: str, out: str, checkpoint: str,
                       file_glob: str = "prediction_log.parquet") -> DataFrame:
    """Append the survival log and keep an all-time confusion matrix; returns the published matrix."""
    stream = read_log_stream(spark, folder, file_glob)
    append_log(stream.where(F.col("model") == "survival"), f"{out}/log", f"{checkpoint}/log")
    matrix = survival_matrix_stream(read_log_stream(spark, folder, file_glob))
    _run(matrix.writeStream.outputMode("complete")
         .foreachBatch(lambda df, _: publish_matrix(df, f"{out}/matrix")), f"{checkpoint}/matrix")
    return spark.read.schema("label INT, prediction INT, count BIGINT").parquet(f"{out}/matrix")


def price_error_stream(stream: DataFrame) -> DataFrame:
    labelled = stream.where((F.col("model") == "price") & F.col("label").isNotNull())
    unique = labelled.dropDuplicates(["log_id"])
    r = F.col("prediction") - F.col("label")
    y = F.col("label")
    return unique.groupBy("version").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.abs(r)).alias("sum_abs"),
        F.sum(r * r).alias("sum_sq"),
        F.sum(F.when(y != 0, F.abs(r) / F.abs(y))).alias("sum_ape"),
        F.count_if(y != 0).alias("n_nonzero"),
        F.var_pop(y).alias("var_y"),
        F.count_if(y == 0).alias("zero_labels"),
    )


def publish_metrics(agg: DataFrame, out: str) -> None:
    sst = F.col("var_y") * F.col("n")
    agg.select(
        "version", "n",
        (F.col("sum_abs") / F.col("n")).alias("mae"),
        F.when(F.col("n_nonzero") > 0, F.col("sum_ape") / F.col("n_nonzero")).alias("mape"),
        F.when(sst != 0, F.lit(1.0) - F.col("sum_sq") / sst).alias("r2"),
        F.sqrt(F.col("sum_sq") / F.col("n")).alias("rmse"),
        "zero_labels",
    ).write.mode("overwrite").parquet(out)


def price_error_monitor(spark: SparkSession, folder: str, out: str, checkpoint: str,
                        file_glob: str = "prediction_log.parquet") -> DataFrame:
    """Running error metrics per price model version; returns the published metrics."""
    agg = price_error_stream(read_log_stream(spark, folder, file_glob))
    _run(agg.writeStream.outputMode("complete").foreachBatch(lambda df, _: publish_metrics(df, f"{out}/metrics")),
         f"{checkpoint}/metrics")
    return spark.read.schema("version INT, n BIGINT, mae DOUBLE, mape DOUBLE, r2 DOUBLE, rmse DOUBLE, "
                             "zero_labels BIGINT").parquet(f"{out}/metrics")
