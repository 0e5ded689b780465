"""Document fingerprints by consistent weighted sampling.

Each sample gives every word gamma variates r and c and a uniform one, all drawn from the word's
hash. They turn the word's weight w into an arrival time at rate w: with y the largest value
exp(r (t - u)), t whole, that is not above w, the time is c / (y exp(r)). Two documents agree on
the word that arrives first, and on its y, with a chance equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Most words have weight 1. There the time is a plain exponential variate, so that one is drawn
first, and r, c and u only for heavier words, from their law given the time at weight 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from staywise.llm.words import PLAIN, Words, chunks, mix

SAMPLES = 128


def _uniform(seed: np.ndarray, number: np.uint64) -> np.ndarray:
    """A number strictly between 0 and 1 from each hash, another one for each ``number``."""
    bits = (seed ^ number) * np.uint64(0xBF58476D1CE4E5B9)
    bits ^= bits >> np.uint64(32)
    bits *= np.uint64(0x94D049BB133111EB)
    bits >>= np.uint64(12)
    out = bits.astype(np.float64)
    out += 0.5
    out *= 2.0**-52
    return out


def signatures(texts: list[str | None], samples: int = SAMPLES) -> np.ndarray:
    """One row of 16-bit samples per text. A word weighs 1 + ln(times it occurs).

    Texts without a word have all samples 0, so they are alike.
    """
    out = np.zeros((len(texts), samples), np.uint16)
    numbers = mix(np.arange(3 * samples, dtype=np.uint64)).reshape(3, samples)
    for first, raws in chunks(texts, 2_000_000):
        words = Words(raws, PLAIN)
        if not len(words):
            continue
        terms, term = np.unique(words.key, return_inverse=True)
        pair, times = np.unique(words.text * len(terms) + term, return_counts=True)
        text, term = pair // len(terms), pair % len(terms)
        opens = np.flatnonzero(np.diff(text, prepend=-1))
        often = np.flatnonzero(times > 1)
        heavy, heavy_term = np.unique(term[often], return_inverse=True)
        log_weight = np.log(1 + np.log(times[often]))
        for j in range(samples):
            time = -np.log(_uniform(terms, numbers[0, j]))
            # Given the time at weight 1, y there is uniform and y exp(r) is 1 plus an exponential.
            log_y = np.log(_uniform(terms[heavy], numbers[1, j]))
            r = np.log1p(-np.log(_uniform(terms[heavy], numbers[2, j])) / time[heavy]) - log_y
            steps = np.floor((log_weight - log_y[heavy_term]) / r[heavy_term])
            arrival = time[term]
            arrival[often] *= np.exp(-r[heavy_term] * steps)
            # The first time tells which word came and at which step, so its bits name the sample.
            winner = mix(np.minimum.reduceat(arrival, opens).view(np.uint64)) >> np.uint64(48)
            out[first + text[opens], j] = np.maximum(winner, 1)
    return out


def _hex(rows: np.ndarray) -> list[str]:
    return [r.astype(">u2").tobytes().hex() for r in rows]


def fingerprint(text: Column, samples: int = SAMPLES) -> Column:
    """Fingerprint of a text column, four hex digits per sample; null counts as empty."""
    @F.pandas_udf("string")
    def signed(texts: pd.Series) -> pd.Series:
        return pd.Series(_hex(signatures(list(texts), samples)), dtype=object)

    return signed(text)


def _samples(prints: pd.Series) -> np.ndarray:
    """Fingerprints as one row of samples each."""
    return np.frombuffer("".join(prints).encode(), "S4").reshape(len(prints), -1)


def compared(text: Column, *others: Column, samples: int = SAMPLES) -> Column:
    """A struct of the text's fingerprint and near_0, near_1 and so on: how alike it and each of
    the other fingerprints are. The share of equal samples estimates generalised Jaccard similarity.
    """
    fields = [StructField("fingerprint", StringType()),
              *(StructField(f"near_{i}", DoubleType()) for i in range(len(others)))]

    @F.pandas_udf(StructType(fields))
    def compare(texts: pd.Series, *prints: pd.Series) -> pd.DataFrame:
        own = pd.Series(_hex(signatures(list(texts), samples)), dtype=object)
        near = {f"near_{i}": (_samples(own) == _samples(p)).mean(axis=1) if len(own) else []
                for i, p in enumerate(prints)}
        return pd.DataFrame({"fingerprint": own, **near})

    return compare(text, *others)


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Share of equal samples of two fingerprint columns."""
    return pd.Series((_samples(a) == _samples(b)).mean(axis=1) if len(a) else [], dtype=float)


def with_next(docs: DataFrame, columns: list[str], ranges: int | None = None) -> DataFrame:
    """doc_id and ``columns``, with next_<column> from the next document by doc_id.

    The last document is followed by the first. doc_ids are cut into ranges of near equal size
    and each range is sorted apart; the first document of a range also visits the range before
    as its closing row, so a text moves once. Null doc_ids come first; rows that share a doc_id
    follow each other in the order of their columns.
    """
    smallest = -2**63
    ids = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("id"))
    ranges = ranges or min(20_000, max(1, ids.count() // 2000))
    shares = [i / ranges for i in range(1, ranges)]
    bounds = np.unique(np.array(ids.approxQuantile("id", shares, 0.1 / ranges) if shares else [], np.int64))

    @F.pandas_udf("long")
    def range_of(id_: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, id_.to_numpy(np.int64), "right"))

    # One row per range, of which there are at most ``ranges``.
    first = sorted((r["part"], r["id"]) for r in
                   ids.groupBy(range_of("id").alias("part")).agg(F.min("id").alias("id")).collect())
    visits = {id_: first[i - 1][0] for i, (_, id_) in enumerate(first)}

    @F.pandas_udf("array<struct<part:bigint,guest:boolean>>")
    def places(id_: pd.Series) -> pd.Series:
        own = np.searchsorted(bounds, id_.to_numpy(np.int64), "right")
        return pd.Series([[{"part": p, "guest": False}, *([{"part": visits[i], "guest": True}] if i in visits else [])]
                          for p, i in zip(own.tolist(), id_.tolist(), strict=True)], dtype=object)

    id_ = F.coalesce(F.col("doc_id").cast("long"), F.lit(smallest)).alias("_id")
    placed = docs.select("doc_id", *columns, id_).withColumn("_place", F.explode(places("_id"))).select(
        "doc_id", *columns, "_id", F.col("_place.guest").alias("_guest"), F.col("_place.part").alias("_part"))
    order = Window.partitionBy("_part").orderBy("_guest", "_id", *columns)
    return (placed.select("doc_id", *columns, "_guest",
                          *(F.lead(c).over(order).alias(f"next_{c}") for c in columns))
            .where(~F.col("_guest")).drop("_guest"))
