"""Shards of near equal bytes that never split a group of equal texts.

The groups are put in the order of a hash of their text and cut into contiguous shards. The
smallest capacity that lets the groups fit is found by binary search; a greedy pass checks each
guess. Groups whose hashes begin alike form one atomic block, so the search sees at most
``2 ** block_bits`` sizes however many documents there are.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.tables import free_name, running_total, slices_for


def cut_positions(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each block: contiguous runs whose largest total is as small as possible."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0

    def cuts(capacity: int) -> list[int]:
        """Where each shard ends if it takes all it can."""
        at, done = [], 0
        for _ in range(shards):
            at.append(int(np.searchsorted(ends, done + capacity, "right")))
            done = int(ends[at[-1] - 1]) if at[-1] else 0
        return at

    low, high = max(-(-total // shards), int(sizes.max(initial=0))), total
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if cuts(middle)[-1] == len(sizes) else (middle + 1, high)
    return np.searchsorted(np.array(cuts(low)), np.arange(len(sizes)), "right")


def shard_documents(docs: DataFrame, shards: int = 8, block_bits: int = 16) -> DataFrame:
    """Add size, shard and slot to documents.

    size is the text's UTF-8 bytes plus 1. Equal texts share a shard; a null text counts as empty.
    Columns of these names are replaced, all others stay.
    slot counts from 0 without gaps in each shard, ordered by a hash of doc_id. A shard may stay
    empty if one group outweighs an even share.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    block = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - block_bits)
    sizes = docs.groupBy(block.alias("block")).agg(F.sum(size).alias("size"), F.count("*").alias("rows"))
    found = sorted((r["block"], r["size"], r["rows"]) for r in sizes.collect())
    shard = cut_positions(np.array([s for _, s, _ in found], np.int64), shards)
    # A block belongs to the first shard whose last block it does not pass.
    number = F.lit(shards - 1)
    for k in range(shards - 1, -1, -1):
        own = [b for (b, _, _), s in zip(found, shard, strict=True) if s == k]
        number = F.when(block <= max(own), k).otherwise(number) if own else number
    slices = slices_for(sum(r for _, _, r in found))
    hashed, piece = F.xxhash64("doc_id"), free_name(docs, "slice")
    placed = docs.withColumns({"size": size, "shard": number.cast("int"), piece: F.pmod(hashed, F.lit(slices)).cast("int")})
    return running_total(placed, "shard", piece, [hashed, "doc_id", "size"], F.lit(1), "slot").drop(piece)
