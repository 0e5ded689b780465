"""Mix sources to target weights by weighted fair queueing.

Each source's documents are shuffled into a queue. A document's virtual finish time is the number
of words queued up to its end, divided by its source's weight; sources therefore advance through
virtual time at rates in proportion to their weights. All queues are merged in that order and the
merged queue is cut where the word budget is spent. A source that runs dry is queued again, up to
``max_repeats`` times, and then leaves its share to the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.tables import running_total, slice_of, slices_for, stored, word_count


def fair_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` to (source, weight, source_size): the words each source should give.

    ``share`` times all words are dealt by weight. No source gives more than ``max_repeats`` times
    its size; what is over goes to the others by weight, until none is above.
    """
    full = F.lit(max_repeats) * F.col("source_size")
    budget = F.lit(share) * F.sum("source_size").over(Window.partitionBy())
    by_need = Window.orderBy(F.col("_full_at"), F.col("source").asc_nulls_last())
    before = by_need.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_need.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # If all sources that fill up earlier are full, this is the time at which the budget is spent.
    spent = sources.withColumn("_full_at", full / F.col("weight")).withColumn(
        "_spent_at", (budget - F.coalesce(F.sum(full).over(before), F.lit(0)))
        / F.sum("weight").over(onward))
    first = F.min(F.when(F.col("_spent_at") <= F.col("_full_at"),
                         F.struct("_full_at", "_spent_at"))).over(Window.partitionBy())
    return spent.withColumn("target", F.least(
        full.cast("double"), F.coalesce(first["_spent_at"] * F.col("weight"), full))).drop("_full_at", "_spent_at")


def mix_sources(docs: DataFrame, weights: DataFrame, share: float = 1.5, max_repeats: int = 2,
                seed: int = 42) -> DataFrame:
    """Add size, source_size, target and copies (how often the mix holds the row) to documents.

    ``weights`` has source and a positive weight for every source, null included. Words are runs
    without ASCII white space; a null text has none. A row without words costs nothing and comes
    with its neighbours in the queue. Equal rows are taken alike. The order of the queue hangs on
    ``seed`` and doc_id, so runs agree.
    """
    hashed = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stored(docs.select("source", hashed.alias("hash"), word_count(F.col("text")).alias("size")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    known = weights.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
    sources = fair_targets(totals.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
                           share, max_repeats)
    sources = stored(sources.withColumn("number", F.row_number().over(
        Window.orderBy(F.col("source").asc_nulls_last()))), "sources")
    whole = sources.agg(F.sum("rows"), F.sum("source_size")).first()
    slices = slices_for(whole[0] or 0)

    queue = sized.withColumn("slice", slice_of(F.col("hash"), slices)).join(
        sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
    queue = running_total(queue.select("number", "weight", "source_size", "hash", "size", "slice"),
                          "number", "slice", ["hash", "size"], F.col("size"), "ahead")
    turns = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    # hash and size are unsigned-ordered through the slice, which leads every comparison.
    merged = stored(queue.select("*", turns.alias("turn")).select(
        "number", "turn", "size", F.struct("slice", "hash", "size").alias("place"),
        ((F.col("turn") * F.col("source_size") + F.col("ahead") + F.col("size"))
         / F.col("weight")).alias("finish")), "queue")
    end = merged.agg(F.max("finish")).first()[0] or 1.0
    ranges = F.least(F.floor(F.col("finish") / F.lit(end or 1.0) * 16 * slices), F.lit(16 * slices)).cast("int")
    ordered = running_total(merged.select(F.lit(0).alias("all"), ranges.alias("range"), "*"), "all", "range",
                            ["finish", "number", "turn", "place"], F.col("size"), "spent")
    # The last place each source reaches in each of its turns before the budget is spent.
    reached = ordered.where(F.col("spent") < F.lit(share * (whole[1] or 0))).groupBy("number").agg(
        *(F.max(F.when(F.col("turn") == t, F.col("place"))).alias(f"reach{t}") for t in range(max_repeats)))
    limits = stored(sources.join(reached, "number", "left").select(
        F.col("source").alias("_source"), F.struct("source_size", "target", *(
            f"reach{t}" for t in range(max_repeats))).alias("_limit")), "limits")

    out = (docs.withColumn("size", word_count(F.col("text")))
           .join(limits, docs["source"].eqNullSafe(F.col("_source")), "left"))
    place = F.struct(slice_of(hashed, slices).alias("slice"), hashed.alias("hash"), F.col("size"))
    copies = sum((F.when(place <= F.col(f"_limit.reach{t}"), 1).otherwise(0) for t in range(max_repeats)), F.lit(0))
    return (out.withColumn("copies", copies).withColumn("source_size", F.col("_limit.source_size"))
            .withColumn("target", F.col("_limit.target")).drop("_source", "_limit"))
