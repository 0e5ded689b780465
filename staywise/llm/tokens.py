"""Byte-level BPE ids of whole texts, with a table of what stands between two spaces."""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import tiktoken

from staywise.llm.words import Words, byte_table, chunks, mix

#: How the byte-level vocabulary divides a text before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Words as the space alone divides them.
PARTS = byte_table(b" ", fold=False)
WHITE = np.isin(np.arange(256), [32, *range(9, 14)])
_encoders: dict[str, Encoder] = {}


def _white_after(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether white space, ASCII or not, stands at each position of UTF-8 data."""
    last = len(data) - 1
    a, b, c = (data[np.minimum(at + i, last)] for i in range(3))
    wide = (a == 0xC2) & ((b == 0x85) | (b == 0xA0)) | (a == 0xE1) & (b == 0x9A) & (c == 0x80)
    wide |= (a == 0xE2) & (b == 0x80) & ((c <= 0x8A) | (c == 0xA8) | (c == 0xA9) | (c == 0xAF))
    return WHITE[a] | wide | (a == 0xE2) & (b == 0x81) & (c == 0x9F) | (a == 0xE3) & (b == 0x80) & (c == 0x80)


class Encoder:
    """Token ids equal to those of the tokenizer on the whole text.

    The tokenizer starts a new token at a single space before a word. A text cut there gives the
    same ids part by part, and parts repeat, so each is encoded once and kept by its hash. A text
    with white space after a space is encoded whole, since the tokenizer may take such a run as
    one. So is a text that holds an added token, such as an end-of-text mark, which has an id of
    its own. The tokenizer's JSON file beside the vocabulary lists those.
    """

    def __init__(self, path: str, most: int = 500_000):
        with open(os.path.splitext(path)[0] + ".json", encoding="utf-8") as description:
            self.added = {t["content"]: t["id"] for t in json.load(description)["added_tokens"]}
        # The empty pattern that no added tokens would give must not match.
        self.marks = re.compile("|".join(map(re.escape, self.added)) or r"(?!)")
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.spaced = np.zeros(max(ranks.values()) + 1, bool)
        self.spaced[[rank for token, rank in ranks.items() if token.startswith(b" ")]] = True
        self.most = most
        self._forget()

    def _forget(self) -> None:
        self.keys = np.empty(0, np.uint64)
        self.first = self.count = np.empty(0, np.int64)
        self.pool = np.empty(0, np.uint32)

    @staticmethod
    def cached(folder: str, name: str = "byte_bpe_50k.tiktoken") -> Encoder:
        """The encoder of this Python process, kept from task to task."""
        path = os.path.join(folder, name)
        if path not in _encoders:
            _encoders[path] = Encoder(path)
        return _encoders[path]

    def whole(self, raw: bytes) -> np.ndarray:
        text, ids, done = raw.decode("utf-8", "replace"), [], 0
        for mark in self.marks.finditer(text):
            ids += [*self.encoding.encode_ordinary(text[done:mark.start()]), self.added[mark[0]]]
            done = mark.end()
        return np.array(ids + self.encoding.encode_ordinary(text[done:]), np.uint32)

    def _learn(self, keys: np.ndarray, parts: list[bytes], opening: np.ndarray) -> None:
        """Add the ids of new parts: each with the space before it, or none if it opens a text."""
        inner = np.flatnonzero(~opening)
        joined = self.whole(b" " + b" ".join([parts[i] for i in inner])) if len(inner) else self.pool[:0]
        starts = np.flatnonzero(self.spaced[joined])
        first, count = np.empty(len(keys), np.int64), np.empty(len(keys), np.int64)
        first[inner], count[inner] = starts, np.diff(starts, append=len(joined))
        pools, size = [self.pool, joined], len(self.pool)
        first[inner] += size
        size += len(joined)
        for i in np.flatnonzero(opening):
            pools.append(self.whole(parts[i]))
            first[i], count[i] = size, len(pools[-1])
            size += len(pools[-1])
        self.pool = np.concatenate(pools)
        order = np.argsort(merged := np.concatenate([self.keys, keys]), kind="stable")
        self.keys = merged[order]
        self.first = np.concatenate([self.first, first])[order]
        self.count = np.concatenate([self.count, count])[order]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for _, raws in chunks(texts, 2_000_000):
            words = Words(raws, PARTS, b" ")
            edge = words.text_start
            spaces = np.flatnonzero(words.data == 32)
            odd = spaces[_white_after(words.data, spaces + 1)]
            odd_text = np.searchsorted(edge, odd, "right") - 1
            fallback = np.zeros(len(raws), bool)
            # The space that divides two texts is not part of either.
            fallback[odd_text[odd != edge[odd_text + 1] - 1]] = True
            for mark in map(str.encode, self.added):
                fallback |= [mark in raw for raw in raws]
            cut = np.flatnonzero(~fallback[words.text])
            text, start, end = words.text[cut], words.start[cut], words.end[cut]
            opening = start == edge[text]
            keys, place, number = np.unique(np.where(opening, mix(words.key[cut]), words.key[cut]),
                                            return_index=True, return_inverse=True)
            if len(self.keys) > self.most:
                self._forget()
            new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
            if len(new):
                at, flat = place[new], words.data.tobytes()
                self._learn(keys[new], [flat[a:b] for a, b in zip(
                    start[at].tolist(), end[at].tolist(), strict=True)], opening[at])
            known = np.searchsorted(self.keys, keys)[number]
            first, count = self.first[known], self.count[known]
            ends = np.cumsum(count)
            ids = self.pool[np.repeat(first - ends + count, count) + np.arange(count.sum())]
            sizes = np.bincount(text, count, len(raws)).astype(np.int64)
            stop = np.cumsum(sizes)
            for i, raw in enumerate(raws):
                yield self.whole(raw) if fallback[i] else ids[stop[i] - sizes[i]:stop[i]]
