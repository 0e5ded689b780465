"""Words of many texts at once, found and hashed on one byte array.

A batch of texts is laid end to end as UTF-8. Word borders, hashes and character counts then
come from a few NumPy passes instead of a Python step for each word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1_000_000
_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x += np.uint64(_STEP)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_table(separators: bytes, fold: bool) -> np.ndarray:
    """A random odd number per byte, zero for separators; upper case as lower if ``fold``."""
    table = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
    if fold:
        table[65:91] = table[97:123]
    table[list(separators)] = 0
    return table


WHITE = bytes([32, *range(9, 14)])
NOT_ALNUM = bytes(b for b in range(128) if not chr(b).isalnum())
#: Words as white space divides them, and as runs of letters and digits in either case.
SPACED = byte_table(WHITE, fold=False)
PLAIN = byte_table(NOT_ALNUM, fold=True)


def chunks(texts: Sequence[str | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about ``limit`` bytes, each with its first position."""
    first, size, part = 0, 0, []
    for at, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if part and size + len(raw) > limit:
            yield first, part
            first, size, part = at, 0, []
        part.append(raw)
        size += len(raw)
    if part:
        yield first, part


class Words:
    """The words of a run of texts: text number, byte range and 64-bit hash of each.

    ``border`` is put between texts and must be a separator in ``table``.
    """

    def __init__(self, raws: list[bytes], table: np.ndarray, border: bytes = b"\n"):
        self.data = np.frombuffer(border.join(raws) + border, np.uint8)
        self.texts = len(raws)
        self.text_start = np.concatenate(
            [[0], np.cumsum([len(r) + 1 for r in raws])]).astype(np.int64)
        inside = (table != 0)[self.data]
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        if inside[0]:
            edges = np.concatenate([[0], edges])
        self.start, self.end = edges[0::2], edges[1::2]
        self.text = np.searchsorted(self.text_start, self.start, "right") - 1
        self.key = self._keys(table)

    def __len__(self) -> int:
        return len(self.start)

    def _keys(self, table: np.ndarray) -> np.ndarray:
        if not len(self.start):
            return np.empty(0, np.uint64)
        n = len(self.data)
        for name, step in (("up", _STEP), ("down", _UNSTEP)):
            if len(_powers[name]) < n:
                powers = np.full(max(n, CHUNK_BYTES + 100_000), step, np.uint64)
                powers[0] = 1
                _powers[name] = np.multiply.accumulate(powers)
        sums = np.add.reduceat(table[self.data] * _powers["up"][:n], self.start)
        return mix(sums * _powers["down"][self.start])

    def prefix_key(self, size: int, table: np.ndarray) -> np.ndarray:
        """Hash of the first ``size`` bytes of each word; shorter words count whole."""
        key = np.full(len(self), size, np.uint64)
        last = len(self.data) - 1
        for i in range(size):
            at = np.minimum(self.start + i, last)
            key = key * np.uint64(_STEP) + np.where(at < self.end, table[self.data[at]], 0)
        return mix(key)

    def counts(self, weights: np.ndarray) -> np.ndarray:
        """Sum over each word of a number per byte (separators must count zero)."""
        if not len(self.start):
            return np.empty(0, weights.dtype)
        return np.add.reduceat(weights[self.data], self.start)

    def char_offsets(self, text: int, at: np.ndarray) -> np.ndarray:
        """Code-point offsets in one text of byte positions in the whole run."""
        first, last = self.text_start[text], self.text_start[text + 1]
        heads = np.concatenate([[0], np.cumsum((self.data[first:last] & 0xC0) != 0x80)])
        return heads[at - first]
