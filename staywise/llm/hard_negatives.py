"""Hard negatives for contrastive training, by threshold joins over an inverted index.

An anchor's positives are the rows of its label with the highest inner products. The hard negatives
of a positive are the best rows of other labels that score close below it. Both are threshold joins:

* rows are indexed by groups of dimensions; a row leaves out its last groups if the norm of that
  suffix is too small to lift a score over the lowest threshold;
* partial scores grow group by group, and a row is dropped once the norms of what remains cannot
  reach a threshold any more;
* thresholds start high and are lowered for the anchors whose windows are not full yet.

Anchors are a query set that is compared with all rows, in blocks of bounded size. A task keeps only
the best few rows of each window, so a large group of equal vectors costs no more than other rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm.tables import stored

GROUP = 16
PAIRS_AT_ONCE = 4_000_000


class SuffixIndex:
    """Rows by groups of dimensions, each without the suffix that cannot matter."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.starts = list(range(0, rows.shape[1], GROUP))
        self.rest = self._suffix_norms(rows)

    def _suffix_norms(self, rows: np.ndarray) -> np.ndarray:
        """Norm of each row from every group on, and a last column of zeros."""
        squares = [np.square(rows[:, s:s + GROUP]).sum(1) for s in self.starts]
        norms = np.sqrt(np.cumsum([np.zeros(len(rows)), *squares[::-1]], axis=0)[::-1].T)
        return (norms * (1 + 1e-5)).astype(rows.dtype)  # rounding must prune nothing

    def above(self, queries: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, row, score) of every pair whose score reaches the query's threshold."""
        rest, least = self._suffix_norms(queries), least[:, None]
        indexed = self.rest[:, :-1] * rest[:, :-1].max(0) >= least.min()
        groups = indexed.sum(1)
        score = np.zeros((len(queries), len(self.rows)), self.rows.dtype)
        alive = np.arange(len(self.rows))
        for g, start in enumerate(self.starts):
            own = alive[groups[alive] > g]
            score[:, own] += queries[:, start:start + GROUP] @ self.rows[own, start:start + GROUP].T
            seen = np.minimum(groups[alive], g + 1)
            can_reach = score[:, alive] + rest[:, seen] * self.rest[alive, seen] >= least
            alive = alive[can_reach.any(0)]
        seen = groups[alive]
        query, at = np.nonzero(score[:, alive] + rest[:, seen] * self.rest[alive, seen] >= least)
        row = alive[at]
        found = score[query, row]
        for g, start in enumerate(self.starts):
            open_ = np.flatnonzero(groups[row] <= g)
            part = slice(start, start + GROUP)
            found[open_] += np.einsum("ij,ij->i", queries[query[open_], part], self.rows[row[open_], part])
        reached = found >= least[query, 0]
        return query[reached], row[reached], found[reached].astype(float)


@dataclass
class Windows:
    """For each window of each anchor, the best rows with a score from ``floor`` to ``ceiling``.

    ``floor`` and ``ceiling`` have a line per anchor and a column per window. Windows hold rows of
    the anchor's label (``same``) or of all others, never the anchor itself.
    """
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    floor: np.ndarray
    ceiling: np.ndarray
    same: bool
    keep: int

    def __post_init__(self):
        self.window, self.score, self.row_id = (np.empty(0, t) for t in (np.int64, float, np.int64))

    def add(self, window: np.ndarray, score: np.ndarray, row_id: np.ndarray) -> None:
        window, score, row_id = (np.concatenate(x) for x in (
            (self.window, window), (self.score, score), (self.row_id, row_id)))
        order = np.lexsort((row_id, -score, window))
        place = np.arange(len(order))
        heads = np.diff(window[order], prepend=-1) != 0
        order = order[place - np.maximum.accumulate(np.where(heads, place, 0)) < self.keep]
        self.window, self.score, self.row_id = window[order], score[order], row_id[order]

    def needed(self) -> np.ndarray:
        """Per anchor the lowest score that can still enter one of its windows."""
        full = self.floor.ravel().copy()
        last = np.flatnonzero(np.bincount(self.window, minlength=full.size) >= self.keep)
        ends = np.searchsorted(self.window, last, "right") - 1
        full[last] = self.score[ends]
        return full.reshape(self.floor.shape).min(1)

    def search(self, ids: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> None:
        """Let a block of rows into the windows."""
        index = SuffixIndex(rows)
        size = np.linalg.norm(self.vectors, axis=1) * np.linalg.norm(rows, axis=1).max(initial=0)
        top = np.minimum(size, self.ceiling.max(1))
        needed = self.needed()
        filled = needed > self.floor.min(1)
        least, before = np.where(filled, needed, np.maximum(needed, 0.7 * top)), np.full(len(top), np.inf)
        pending = np.flatnonzero(needed <= size * (1 + 1e-5))
        step = max(1, PAIRS_AT_ONCE // max(len(rows), 1))
        while len(pending):
            for at in range(0, len(pending), step):
                part = pending[at:at + step]
                query, row, score = index.above(self.vectors[part].astype(rows.dtype), least[part])
                anchor = part[query]
                fits = ((labels[row] == self.labels[anchor]) == self.same) & (ids[row] != self.ids[anchor]) \
                    & (score < before[anchor])
                anchor, row, score = anchor[fits], row[fits], score[fits]
                for w in range(self.floor.shape[1]):
                    inside = (score >= self.floor[anchor, w]) & (score <= self.ceiling[anchor, w])
                    self.add(anchor[inside] * self.floor.shape[1] + w, score[inside], ids[row[inside]])
            needed = self.needed()
            pending = pending[least[pending] > needed[pending]]
            before[pending] = least[pending]
            lower = 0.8 * least[pending]
            least[pending] = np.where(lower < 0.2 * top[pending], needed[pending], np.maximum(lower, needed[pending]))


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as lines of a matrix of ``width`` columns, cut there or filled up with zeros."""
    size = vectors.value_lengths().to_numpy()
    full = np.zeros((len(vectors), max(width, size.max(initial=0))))
    full[np.arange(full.shape[1]) < size[:, None]] = vectors.flatten().to_numpy()
    return full[:, :width]


def _exact_type(rows: np.ndarray, queries: np.ndarray) -> type:
    """The number format that holds every score of whole numbers exactly."""
    largest = np.linalg.norm(rows, axis=1).max(initial=0) * np.linalg.norm(queries, axis=1).max(initial=0)
    if largest >= 2**53:
        raise ValueError("inner products reach 2^53; scale the vectors down")
    return np.float32 if largest < 2**24 else np.float64


def _best_in_tasks(rows: DataFrame, windows: Windows) -> DataFrame:
    """The best rows of every window in each task: window, row_id, score."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch["vector"], windows.vectors.shape[1])
            windows.search(batch["id"].to_numpy(), batch["label"].to_numpy(),
                           own.astype(_exact_type(own, windows.vectors)))
        yield pa.RecordBatch.from_pydict({"window": windows.window, "row_id": windows.row_id,
                                          "score": windows.score.astype(np.int64)})

    return rows.mapInArrow(search, "window long, row_id long, score long")


def _first(found: DataFrame, keep: int) -> DataFrame:
    """The best rows of every window over all tasks, with their rank from 1."""
    order = Window.partitionBy("window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    return vector.isNotNull() & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   closeness: tuple[int, int] = (80, 100), anchors_at_once: int = 20_000) -> DataFrame:
    """Pairs of anchor and positive with up to ``negatives`` hard negatives each.

    Both tables have id (long), label (long) and vector (array of whole numbers as doubles). A negative
    has another label and scores at most as high as the positive, and at least ``closeness`` (a
    fraction) of it. Higher scores come first, then smaller ids. Rows with a null are passed over, and
    so are positives with negative scores, which no row can be close to. Shorter vectors count as
    filled up with zeros. A repeated row counts each time, but a row never meets its own id.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    rows = rows.select("id", "label", "vector").dropna()
    anchors = stored(anchors.select("id", "label", "vector").dropna().dropDuplicates(["id"]), "anchors")
    spark, parts = rows.sparkSession, max(1, -(-anchors.count() // anchors_at_once))
    out = None
    for part in range(parts):
        # Of bounded size, however many anchors there are.
        own = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).orderBy("id").toArrow().combine_chunks()
        ids, labels = own["id"].to_numpy(), own["label"].to_numpy()
        vectors = own["vector"].combine_chunks()
        queries = _matrix(vectors, vectors.value_lengths().to_numpy().max(initial=1))
        bottom = np.zeros((len(ids), 1))
        nearest = Windows(ids, labels, queries, bottom, bottom + np.inf, True, positives)
        found = _first(_best_in_tasks(rows, nearest), positives).toPandas()

        # Windows without a positive stay closed.
        floor, ceiling = np.full((len(ids), positives), np.inf), np.full((len(ids), positives), -np.inf)
        place = found["window"].to_numpy(), found["rank"].to_numpy() - 1
        ceiling[place], floor[place] = found["score"], -(-found["score"].to_numpy() * closeness[0] // closeness[1])
        hard = _first(_best_in_tasks(rows, Windows(ids, labels, queries, floor, ceiling, False, negatives)), negatives)
        pairs = spark.createDataFrame(
            [(int(a * positives + r), int(ids[a]), int(p), int(s))
             for a, r, p, s in zip(*place, found["row_id"], found["score"], strict=True)],
            "window long, anchor_id long, positive_id long, positive_score long")
        mined = hard.join(pairs, "window").select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"),
                                                  F.col("row_id").alias("negative_id"), "positive_score",
                                                  F.col("score").alias("negative_score"))
        out = mined if out is None else out.unionByName(mined)
    return out
