"""From raw documents to packed training sequences, in five stages.

Each stage reads what the stage before it kept and returns the columns of ``documents``; the last
returns the packed pieces. ``run`` stores every stage's result as Parquet in the session's shared
folder, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staywise.llm import secrets, toxicity
from staywise.llm.mixing import mix_sources
from staywise.llm.near_duplicates import near_duplicates
from staywise.llm.packing import pack_documents
from staywise.llm.queries import source_weights, training_labels
from staywise.llm.tables import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below one half for toxicity."""
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    return toxicity.score_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the row with the smallest doc_id of each group of near duplicates.

    Rows are told apart by a key of their own, so ids may be null or repeat: a null id comes last,
    and one row stays where several share the smallest id.
    """
    keyed = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-documents")
    found = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), shingle=4, max_distance=4)
    member = found.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
    first = member.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")).alias("first"))
    return keyed.join(first.select("first._row"), "_row", "left_semi").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace every secret found in a text; all documents stay."""
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))
    return (found.withColumn("text", secrets.redact(F.col("text"), F.col("secrets")))
            .withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that each source gives its share of words."""
    mixed = mix_sources(docs, source_weights(docs), share=1.5, max_repeats=2)
    return (mixed.where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies")))
            .select(docs.columns))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of 1024 ids with the place of each piece."""
    return pack_documents(docs, capacity=1024, end_token=2)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("keep one of each group of near duplicates", keep_one_of_each_group),
    ("redact secrets", redact_secrets),
    ("mix sources", mix),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
