"""Pack tokenised documents into sequences of fixed capacity with few gaps.

Token counts are whole numbers up to the capacity, so the packing is planned on how many pieces
there are of each length: a table whose size does not grow with the corpus. The plan pairs the
large pieces (over a third of the capacity, at most two fit) greedily, longest first, each with
the largest partner that fits; smaller pieces then fill the tightest gap that takes them. Each
piece finds its place from its rank among the pieces of its length, without any global sort.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.tables import stored
from staywise.llm.tokens import Encoder


STEP = 500


@dataclass
class Bins:
    """``count`` equal sequences: their free tokens, and (length, first rank) of each piece."""

    count: int
    gap: int
    pieces: list[tuple[int, int]] = field(default_factory=list)

    def split(self, count: int) -> Bins:
        """Take ``count`` of the sequences off, with the first ranks."""
        taken = Bins(count, self.gap, list(self.pieces))
        self.pieces = [(length, rank + count) for length, rank in self.pieces]
        self.count -= count
        return taken

    def put(self, length: int, rank: int) -> None:
        self.pieces.append((length, rank))
        self.gap -= length


def plan(lengths: np.ndarray, capacity: int) -> list[Bins]:
    """Sequences for ``lengths[n]`` pieces of n tokens each."""
    left = {n: int(c) for n, c in enumerate(lengths) if n and c}
    used = dict.fromkeys(left, 0)
    by_gap: dict[int, list[Bins]] = {}
    large = [n for n in sorted(left, reverse=True) if 3 * n > capacity]

    def take(length: int, count: int) -> int:
        rank = used[length]
        used[length] += count
        left[length] -= count
        return rank

    for length in large:
        while left[length]:
            partner = next((n for n in large if n <= min(length, capacity - length) and left[n]), None)
            if partner == length and left[length] == 1:
                partner = next((n for n in large if n < length and left[n]), None)
            if partner is None:
                count = left[length]
            else:
                count = left[length] // 2 if partner == length else min(left[length], left[partner])
            bins = Bins(count, capacity)
            bins.put(length, take(length, count))
            if partner is not None:
                bins.put(partner, take(partner, count))
            by_gap.setdefault(bins.gap, []).append(bins)
    for length in (n for n in sorted(left, reverse=True) if 3 * n <= capacity):
        while left[length]:
            gap = min((g for g, b in by_gap.items() if g >= length and b), default=None)
            if gap is None:
                bins = Bins(-(-left[length] // (capacity // length)), capacity)
            else:
                bins = by_gap[gap].pop()
            each = bins.gap // length
            full = min(bins.count, left[length] // each)
            if full < bins.count:
                if not full:
                    full, each = 1, left[length]
                rest, bins = bins, bins.split(full)
                if rest.count:
                    by_gap.setdefault(rest.gap, []).append(rest)
            for _ in range(each):
                bins.put(length, take(length, full))
            by_gap.setdefault(bins.gap, []).append(bins)
    return [b for group in by_gap.values() for b in group if b.pieces]


def places(bins: list[Bins], capacity: int) -> dict[int, np.ndarray]:
    """Per length: rows (first rank, first sequence, offset) by rank."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    sequence = 0
    for group in bins:
        offset = 0
        for length, rank in group.pieces:
            found.setdefault(length, []).append((rank, sequence, offset))
            offset += length
        sequence += group.count
    return {length: np.array(sorted(rows), np.int64) for length, rows in found.items()}


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = 1024,
                   end_token: int = 2, keep_ids: bool = True) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, checksum, sequence_id, offset and ids.

    A document is its token ids and ``end_token``. Longer ones than ``capacity`` are cut into whole
    sequences, with the remainder as the first piece. Null and empty texts are one end token.
    ``checksum`` is the CRC-32 of the ids as little-endian 32-bit numbers; ``ids`` (the same bytes)
    is left out if ``keep_ids`` is false. ``vocabulary`` is the folder of the tokenizer's files,
    by default the one that TOKENIZER_DIR names.
    """
    folder = vocabulary or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder.cached(folder)
        end = np.array([end_token], "<u4")
        ranks = np.zeros(capacity + 1, np.int64)
        task = TaskContext.get().partitionId()
        for batch in batches:
            # Few documents at a time, since their ids take more memory than their texts.
            for at in range(0, len(batch), STEP):
                part, rows = batch.iloc[at:at + STEP], []
                texts = [t if isinstance(t, str) else "" for t in part["text"]]
                for doc_id, body in zip(part["doc_id"], encoder.encode(texts), strict=True):
                    ids = np.append(body, end).astype("<u4")
                    size = len(ids)
                    edges = [0, *range(size % capacity or capacity, size + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        own = ids[a:b].tobytes()
                        rows.append((doc_id, piece, a, b - a, zlib.crc32(own), task, ranks[b - a],
                                     own if keep_ids else None))
                        ranks[b - a] += 1
                out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "checksum", "task", "rank", "ids"])
                out["doc_id"] = out["doc_id"].astype("Int64")
                yield out if keep_ids else out.drop(columns="ids")

    schema = "doc_id long, piece int, start long, length long, checksum long, task int, rank long" + (
        ", ids binary" if keep_ids else "")
    # Ranks count the pieces of one length in one task; the stored table fixes them.
    pieces = stored(docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(cut, schema), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = stored(counts.select("length", "task", "count", F.coalesce(
        F.sum("count").over(earlier), F.lit(0)).alias("before")), "piece-counts")
    lengths = np.zeros(capacity + 1, np.int64)
    for row in before.groupBy("length").agg(F.sum("count").alias("count")).collect():
        lengths[row["length"]] = row["count"]
    table = places(plan(lengths, capacity), capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.zeros((len(length), 2), np.int64)
        size, at = length.to_numpy(), rank.to_numpy()
        for n in np.unique(size):
            rows, own = table[n], np.flatnonzero(size == n)
            hit = rows[np.searchsorted(rows[:, 0], at[own], "right") - 1]
            out[own, 0] = hit[:, 1] + at[own] - hit[:, 0]
            out[own, 1] = hit[:, 2]
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    columns = ["doc_id", "piece", "start", "length", "checksum"]
    ranked = pieces.join(before.drop("count"), ["length", "task"]).withColumn(
        "_place", placed("length", F.col("before") + F.col("rank")))
    return ranked.select(*columns, "_place.sequence_id", "_place.offset", *(["ids"] if keep_ids else []))
