"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A fingerprint is 64 majority votes over the hashes of a document's word shingles. Two documents
are linked if their fingerprints differ in at most ``max_distance`` bits, and linked documents
form groups.

Searching all 64 bits at once prunes badly: random fingerprints lie about 32 bits apart, so nearly
every border is close to nearly every point. The bits are therefore cut into bands. Two
fingerprints at distance d differ in at most ``d // bands`` bits of some band, so each band gets a
tree of its own with that smaller radius. A tree node holds a vantage point and a threshold; by the
triangle inequality a point further than the radius from the threshold has all its partners on its
own side, and any other point goes to both. The leaves are the shards, and inside a shard the
whole fingerprints are searched with a local tree of the same kind.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.components import link_components
from staywise.llm.tables import stored
from staywise.llm.words import mix

LEAF = 512
ALL = (1 << 64) - 1
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle: int) -> int:
    """Majority bits of the shingles' XXH64 hashes (seed 42), as an unsigned number.

    A-Z count as a-z. A text with fewer words than a shingle is one shingle; without words, 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in
                       zip(starts[:n].tolist(), ends[len(words) - n:].tolist(), strict=True)],
                      np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        votes += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1,
                               bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def distance(a: np.ndarray, b: np.ndarray | np.uint64) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _split(points: np.ndarray, vantage: np.uint64, threshold: int,
           radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions that must be searched inside and outside the ball around ``vantage``."""
    d = distance(points, vantage).astype(np.int16)
    return np.flatnonzero(d <= threshold + radius), np.flatnonzero(d > threshold - radius)


def _choose(points: np.ndarray) -> tuple[np.uint64, int] | None:
    """A vantage point and threshold that halve the points best, of a few tries."""
    best = None
    for vantage in points[np.linspace(0, len(points) - 1, 4).astype(int)]:
        d = distance(points, vantage)
        threshold = int(np.median(d))
        for t in (threshold - 1, threshold):
            inside = int((d <= t).sum())
            uneven = abs(2 * inside - len(points))
            if 0 < inside < len(points) and (best is None or uneven < best[0]):
                best = (uneven, vantage, t)
    return best and (best[1], best[2])


@dataclass
class VantageTree:
    """Nodes by heap number: node i has its children at 2 i + 1 and 2 i + 2."""

    mask: int
    radius: int
    nodes: dict[int, tuple[np.uint64, int]]

    @staticmethod
    def build(sample: np.ndarray, mask: int, radius: int, depth: int) -> VantageTree:
        nodes: dict[int, tuple[np.uint64, int]] = {}
        todo = [(0, np.unique(sample & np.uint64(mask)), 0)]
        while todo:
            at, points, level = todo.pop()
            node = _choose(points) if level < depth and len(points) > 1 else None
            if node:
                nodes[at] = node
                near = distance(points, node[0]) <= node[1]
                todo += [(2 * at + 1, points[near], level + 1), (2 * at + 2, points[~near], level + 1)]
        return VantageTree(mask, radius, nodes)

    def shards(self, points: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions of the points that may have a partner there."""
        masked = points & np.uint64(self.mask)
        todo = [(0, np.arange(len(points)))]
        while todo:
            at, rows = todo.pop()
            if not len(rows):
                continue
            if at not in self.nodes:
                yield at, rows
                continue
            inside, outside = _split(masked[rows], *self.nodes[at], self.radius)
            todo += [(2 * at + 1, rows[inside]), (2 * at + 2, rows[outside])]


class _Groups:
    """Union-find over positions."""

    def __init__(self, n: int):
        self.parent = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        """Join each pair by passing the smaller root on until nothing changes."""
        while True:
            ra, rb = self.parent[a], self.parent[b]
            apart = ra != rb
            if not apart.any():
                return
            a, b = a[apart], b[apart]
            high, low = np.maximum(ra[apart], rb[apart]), np.minimum(ra[apart], rb[apart])
            np.minimum.at(self.parent, high, low)
            while True:
                up = self.parent[self.parent]
                if (up == self.parent).all():
                    break
                self.parent = up


def group_near(points: np.ndarray, radius: int, mask: int = ALL, band_radius: int | None = None) -> np.ndarray:
    """For distinct fingerprints, the position of each one's group's first member.

    Only pairs within ``band_radius`` in the bits of ``mask`` need to be found. The search splits
    the points by their distance in those bits, then by their whole distance, as long as the two
    halves hold fewer pairs than the points did. Links are followed and never listed, so memory
    stays near the number of points.
    """
    groups = _Groups(len(points))
    views = [(points & np.uint64(mask), radius if band_radius is None else band_radius), (points, radius)]
    todo = [(np.arange(len(points)), 0)]
    while todo:
        rows, view = todo.pop()
        if len(rows) > LEAF and view < len(views):
            seen, reach = views[view]
            node = _choose(seen[rows])
            parts = _split(seen[rows], *node, reach) if node else ()
            if parts and sum(len(p) ** 2 for p in parts) < 0.9 * len(rows) ** 2:
                todo += [(rows[p], view) for p in parts]
            else:
                todo.append((rows, view + 1))
            continue
        for at in range(0, len(rows), LEAF):
            block = rows[at:at + LEAF]
            for other in range(at, len(rows), 16 * LEAF):
                right = rows[other:other + 16 * LEAF]
                i, j = np.nonzero(distance(points[block][:, None], points[right][None]) <= radius)
                groups.link(block[i], right[j])
    return groups.parent


def _bands(count: int) -> list[int]:
    edges = [round(64 * i / count) for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]


def _route(batches: Iterator[pd.DataFrame], trees: list[VantageTree],
           crowded: dict[tuple[int, int], int]) -> Iterator[pd.DataFrame]:
    """Each fingerprint at every leaf that may hold a partner of it.

    A crowded leaf is cut into parts; each pair of parts meets under a pair number of its own.
    """
    for batch in batches:
        own = batch["fingerprint"].to_numpy(np.int64)
        for band, tree in enumerate(trees):
            for leaf, rows in tree.shards(own.view(np.uint64)):
                parts = crowded.get((band, leaf), 1)
                mine = mix(own[rows].view(np.uint64)) % np.uint64(parts)
                for other in range(parts):
                    low, high = np.minimum(mine, other), np.maximum(mine, other)
                    yield pd.DataFrame({"band": band, "leaf": leaf, "fingerprint": own[rows],
                                        "pair": (low * np.uint64(parts) + high).astype(np.int64)})[
                        ["band", "leaf", "pair", "fingerprint"]]


def near_duplicates(docs: DataFrame, shingle: int = 4, max_distance: int = 4,
                    bands: int | None = None, shard_rows: int = 4096,
                    sample_rows: int = 50_000,
                    task_rows: int = 200_000) -> DataFrame:
    """doc_id, fingerprint (signed 64-bit) and component_id for every row of ``docs``.

    component_id is the smallest doc_id that a chain of links reaches. Texts that are null or
    hold no word share fingerprint 0. Repeated rows each give a row; rows with a null doc_id take
    part, and a group of them alone has a null component_id. ``bands`` defaults to
    ``max_distance + 1``, where a band's radius is 0 and no fingerprint needs copies.
    A shard of over ``task_rows`` fingerprints is searched by several tasks.
    The trees are built on at most ``sample_rows`` fingerprints; that choice affects speed only.
    """
    bands = bands or max_distance + 1

    @F.pandas_udf("long")
    def fingerprint(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([simhash(t, shingle) for t in text], np.uint64).view(np.int64))

    prints = stored(docs.select("doc_id", fingerprint("text").alias("fingerprint")), "fingerprints")
    nodes = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    total = nodes.count()
    sample = (nodes.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(sample_rows).collect())
    points = np.array([r[0] for r in sample], np.int64).view(np.uint64)
    depth = min(12, max(0, int(np.ceil(np.log2(max(total, 1) / shard_rows)))))
    trees = [VantageTree.build(points, mask, max_distance // bands, depth) for mask in _bands(bands)]

    places = nodes.select("fingerprint").mapInPandas(
        lambda batches: _route(batches, trees, {}), "band int, leaf long, pair long, fingerprint long")
    # One row per overfull leaf, of which there are at most bands * 2 ** depth.
    crowded = {(r["band"], r["leaf"]): -(-r["count"] // task_rows) for r in
               places.groupBy("band", "leaf").count().where(F.col("count") > task_rows).collect()}

    def search(shard: pd.DataFrame) -> pd.DataFrame:
        tree = trees[shard["band"].iloc[0]]
        own = np.unique(shard["fingerprint"].to_numpy(np.int64))
        first = group_near(own.view(np.uint64), max_distance, tree.mask, tree.radius)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"a": own[linked], "b": own[first[linked]]})

    links = (nodes.select("fingerprint").mapInPandas(
        lambda batches: _route(batches, trees, crowded), places.schema)
        .groupBy("band", "leaf", "pair").applyInPandas(search, "a long, b long"))
    roots = link_components(links)
    # Every fingerprint with its group's root, then the root's smallest document.
    member = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "doc_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = member.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = stored(member.join(smallest, "root").select("fingerprint", "component_id"), "groups")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
