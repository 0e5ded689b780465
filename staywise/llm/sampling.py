"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int,
                    seed: int = 17) -> pd.DataFrame:
    """Up to ``per_class`` texts of each label 0 and 1, with columns text and label.

    ``labels`` has doc_id and label. The choice follows a hash of doc_id, so it is the same on
    every run. Rows with a null id or another label are left out; a null text counts as empty.
    """
    order = F.xxhash64(F.lit(seed), "doc_id")
    known = labels.select("doc_id", F.col("label").cast("int").alias("label")).where("doc_id is not null")
    chosen = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(order, "doc_id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    # At most 2 * per_class short rows, so every executor can hold them.
    picked = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
              .join(F.broadcast(chosen), "doc_id")
              # A repeated id gives one row, so the sample stays as large as stated.
              .groupBy("doc_id").agg(F.min(F.struct("text", "label")).alias("row")).select("doc_id", "row.*"))
    rows = pd.DataFrame([tuple(r) for r in picked.collect()], columns=["doc_id", "text", "label"])
    return rows.sort_values("doc_id")[["text", "label"]].reset_index(drop=True)
