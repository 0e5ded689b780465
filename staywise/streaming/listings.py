"""Structured Streaming over arriving listing files.

Every job reads the city snapshots as file streams with the declared schema
(columns bound by name), tags the city, nulls missing-value tokens, and writes
through ``foreachBatch`` into tables under a storage folder.  Each micro-batch
writes into its own ``batch=<id>`` folder with overwrite, so a batch replayed
after a restart replaces its earlier output: together with the checkpointed
source offsets, a restart neither loses nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.functions import NUMBER_PATTERN, is_valid_date_text
from staywise.operators.cleaning import row_digest
from staywise.session import path_exists
from staywise.sources.listings import LISTING_COLUMNS, LISTING_SCHEMA, clean_columns

BRONZE_COLUMNS = ["city", "listing_id", "host_id", "last_scraped", "first_review", "last_review",
                  "price", "review_scores_rating"]
INGEST_DATES = ["last_scraped", "first_review", "last_review"]


def read_listing_stream(spark: SparkSession, tables: Sequence[tuple[str, str]],
                        files_per_trigger: int = 1000) -> DataFrame:
    """Both city snapshots as one stream of typed, token-cleaned rows."""
    streams = []
    for city, path in tables:
        if not path_exists(spark, path):
            raise FileNotFoundError(f"listing table not found: {path}")
        # A file source watches a folder; a single table file is picked out of
        # its folder by name.
        folder, _, name = path.rstrip("/").rpartition("/")
        reader = spark.readStream.schema(LISTING_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
        if name.endswith(".parquet") and not _is_dir(spark, path):
            reader = reader.option("pathGlobFilter", name)
            path = folder
        s = reader.parquet(path)
        streams.append(s.select(F.lit(city).alias("city"), *LISTING_COLUMNS))
    return clean_columns(reduce(DataFrame.unionByName, streams))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def _batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch={batch_id}"


def _run(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


def _read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.option("basePath", table).parquet(table)


# --- bronze ingestion --------------------------------------------------------------

QUARANTINE_SCHEMA = ("city string, listing_id bigint, column string, raw_value string, "
                     "quarantined_at timestamp")


def ingest_batch(batch: DataFrame, bronze: str, quarantine: str, batch_id: int) -> None:
    """Split a micro-batch into typed bronze rows and quarantined cells.

    A price is a number with ``$`` and ``,`` only; other marks, or nothing beside them, do not read.
    """
    price = F.translate("price", "$,", "")
    checks = [F.when(F.col(c).isNotNull() & ~is_valid_date_text(c),
                     F.struct(F.lit(c).alias("column"), F.col(c).alias("raw_value")))
              for c in INGEST_DATES]
    checks.append(F.when(~price.rlike(NUMBER_PATTERN),
                         F.struct(F.lit("price").alias("column"), F.col("price").alias("raw_value"))))
    # Only what is written is cached, not the long texts.
    tagged = batch.select(*BRONZE_COLUMNS, F.filter(F.array(*checks), lambda x: x.isNotNull()).alias("_bad")).persist()
    good = tagged.where(F.size("_bad") == 0).select(
        "city", "listing_id", "host_id",
        *[F.try_to_date(c, "yyyy-MM-dd").alias(c) for c in INGEST_DATES],
        price.cast("double").alias("price"), "review_scores_rating")
    good.write.mode("overwrite").partitionBy("city").parquet(_batch_path(bronze, batch_id))
    bad = tagged.where(F.size("_bad") > 0).select(
        "city", "listing_id", F.explode("_bad").alias("b")).select(
        "city", "listing_id", "b.column", "b.raw_value", F.current_timestamp().alias("quarantined_at"))
    bad.write.mode("overwrite").parquet(_batch_path(quarantine, batch_id))
    tagged.unpersist()


def ingest(spark: SparkSession, tables: Sequence[tuple[str, str]], root: str, files_per_trigger: int = 1000) -> DataFrame:
    """Append arriving rows to ``<root>/bronze`` (by city); failures to ``<root>/quarantine``.

    Called again with the same ``root``, it goes on with the files that have arrived since.
    """
    bronze, quarantine = f"{root}/bronze", f"{root}/quarantine"
    stream = read_listing_stream(spark, tables, files_per_trigger)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: ingest_batch(df, bronze, quarantine, batch_id))
    _run(writer, f"{root}/_checkpoints/ingest")
    return _read_batches(spark, bronze, "city string").select(*BRONZE_COLUMNS)


# --- streaming dedupe --------------------------------------------------------------

GROUP_COLUMNS = ["digest", "city", "listing_id", "last_scraped", "price"]


def dedupe_stream(spark: SparkSession, tables: Sequence[tuple[str, str]], root: str) -> DataFrame:
    """Count identical rows across the stream; each update rewrites its group's count.

    Rows are told apart by a digest, so the state holds no long texts. The group
    state lives in the checkpointed state store, so a restart resumes the counts.  Every micro-batch emits the groups it changed with their new
    count; the current table keeps, per group, the count of its latest batch.
    """
    groups = f"{root}/groups"
    stream = read_listing_stream(spark, tables)
    stream = stream.withColumn("digest", row_digest(["city", *LISTING_COLUMNS], stream))
    counts = stream.groupBy(*GROUP_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))

    def write(df: DataFrame, batch_id: int) -> None:
        df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            _batch_path(groups, batch_id))

    _run(counts.writeStream.outputMode("update").foreachBatch(write), f"{root}/_checkpoints/dedupe")
    updates = spark.read.option("basePath", groups).parquet(groups)
    latest = updates.groupBy(*GROUP_COLUMNS).agg(F.max_by("copies", "batch_id").alias("copies"))
    return latest.select("city", "listing_id", "last_scraped", "price", F.col("copies").cast("long"))


# --- streaming scoring -------------------------------------------------------------

def score_stream(spark: SparkSession, tables: Sequence[tuple[str, str]], root: str, pipeline: PipelineModel) -> DataFrame:
    """Score arriving rows with a loaded pipeline; one prediction per row."""
    out = f"{root}/predictions"
    stream = read_listing_stream(spark, tables).withColumn("id", F.lit(None).cast("long"))

    def write(df: DataFrame, batch_id: int) -> None:
        scored = pipeline.transform(df).select("city", "listing_id", "prediction")
        scored.write.mode("overwrite").partitionBy("city").parquet(_batch_path(out, batch_id))

    _run(stream.writeStream.foreachBatch(write), f"{root}/_checkpoints/score")
    return spark.read.option("basePath", out).parquet(out)
