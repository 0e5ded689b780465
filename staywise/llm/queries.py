"""One job per operator over a folder's ``documents`` table, each taking (spark, folder).

They run the operators with production settings and return digests of the results, which are
small enough to compare and store: hashes of spans and texts instead of the texts.
"""

from __future__ import annotations

from secrets import token_bytes

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staywise.llm import fingerprints, pseudonyms, quality_model, quality_rules, secrets, toxicity
from staywise.llm.mixing import mix_sources
from staywise.llm.near_duplicates import near_duplicates as find_near_duplicates
from staywise.llm.packing import pack_documents
from staywise.llm.sharding import shard_documents as place_in_shards
from staywise.llm.tables import read_table
from staywise.llm.url_rules import UrlRule, judge_urls

SOURCE_WEIGHTS = (3, 1, 2)
#: Hosts and the starts of paths, with the verdict on their pages.
SITE_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
              "com/fr/": "allow", "com/de/": "block"}
#: Words in hosts or paths that mark pages without use for training, where no site rule applies.
JUNK_WORDS = ["adult", "betting", "casino", "cheap", "escort", "jackpot", "lottery", "pills", "poker", "porn",
              "replica", "sex", "slots", "spam", "torrent", "viagra", "warez", "xxx"]


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from the models, to measure them on."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_labels(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return (read_table(spark, folder, "labels").where(~held_out())
            .select("doc_id", F.col(name).alias("label")))


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn to the sources in code-point order, null last."""
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*(F.lit(w) for w in SOURCE_WEIGHTS))
    return docs.select("source").distinct().select("source", F.get(weights, number % 3).alias("weight"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints of 4-word shingles differ in at most 4 bits."""
    found = find_near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_distance=4)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All texts with personal numbers, dates and addresses replaced, and counts by kind.

    The key comes from ``spark.staywise.pseudonyms.key``. Without one, every run draws its own: values
    stay linked within the run, and nobody can undo it.
    """
    key = spark.conf.get("spark.staywise.pseudonyms.key", None)
    docs = pseudonyms.pseudonymise_documents(read_table(spark, folder, "documents"),
                                             key.encode() if key else token_bytes(32))
    return docs.select("doc_id", "text", *(F.col(f"found.{k}").alias(f"n_{k}") for k in pseudonyms.KINDS))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each text and of an edit of it, and how alike they and the next text are."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("fingerprint", fingerprints.fingerprint(F.col("text")))
    pairs = fingerprints.with_next(docs, ["text", "fingerprint"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half),
                                                 F.substring("next_text", F.lit(1), half)))
    signed = edited.select(
        "doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprints.compared(F.col("edited"), F.col("fingerprint")).alias("edit"),
        fingerprints.likeness("fingerprint", "next_fingerprint").alias("near_next"))
    return signed.select("doc_id", "n_chars", "edited_sha256", "fingerprint",
                         F.col("edit.fingerprint").alias("edited_fingerprint"),
                         F.col("edit.near_0").alias("near_edited"), "near_next")


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, training_labels(spark, folder, "toxic"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"), F.size("toxic_spans").alias("n_spans"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of one and a half times all words takes."""
    docs = read_table(spark, folder, "documents")
    mixed = mix_sources(docs, source_weights(docs), share=1.5, max_repeats=2)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    packed = pack_documents(read_table(spark, folder, "documents"), capacity=1024, end_token=2, keep_ids=False)
    return packed.withColumnRenamed("checksum", "ids_crc32")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts and digest of the patterns' spans, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = secrets.find_secrets(docs, secrets.fit_secrets(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(secrets.span_list(fixed), 256).alias("base_sha256"),
                        secrets.span_list(F.col("secrets")).alias("spans"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, equal texts together."""
    docs = read_table(spark, folder, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    return place_in_shards(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of each document and whether fixed and learned rules keep it."""
    docs = read_table(spark, folder, "documents")
    rules = quality_rules.fit_rules(docs, read_table(spark, folder, "labels").select(
        "doc_id", F.col("quality").alias("label")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return quality_rules.text_statistics(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & ~quality_rules.is_junk(rules)).alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a model that has not seen the held-out ones."""
    docs = read_table(spark, folder, "documents")
    model = quality_model.fit_quality(docs, training_labels(spark, folder, "quality"))
    return quality_model.score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.3).cast("int").alias("predicted"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page: by the longest site rule, else by words that mark junk."""
    sites = [UrlRule(f"||{site}", verdict, rank=1) for site, verdict in SITE_RULES.items()]
    junk = [UrlRule(f"^{word}^", "block") for word in JUNK_WORDS]
    judged = judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), [*sites, *junk])
    site = F.when(F.startswith("rule", F.lit("||")), F.substring("rule", 3, 2**31 - 1))
    return judged.select("page_id", "host", "path", site.alias("rule"), "verdict", F.col("rule").alias("pattern"))
