"""Linear-chain conditional random fields over hashed token features, in NumPy.

Chains are walked in step: position t of every chain in a batch is handled at once. Long chains are
walked as blocks side by side. A block's transfer matrix, its effect on whatever comes into it, is found
first; what enters each block follows from those, so the result is that of the whole chain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BLOCK = 128


def chains(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each chain. ``breaks`` marks tokens that open a chain."""
    if not len(breaks):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    breaks = breaks.copy()
    breaks[0] = True
    start = np.flatnonzero(breaks)
    return start, np.diff(np.append(start, len(breaks)))


class _Blocks:
    """Chains cut into blocks, the longest first.

    ``follows`` lists pairs of arrays, blocks and the next blocks of their chains: first the second blocks
    of all chains, then the third ones. ``cut`` are the blocks of chains that have several.
    """

    def __init__(self, start: np.ndarray, length: np.ndarray):
        count = -(-length // BLOCK)
        first = np.cumsum(count) - count
        place = (np.arange(count.sum()) - np.repeat(first, count)) * BLOCK
        size = np.minimum(np.repeat(length, count) - place, BLOCK)
        order = np.argsort(-size, kind="stable")
        self.start, self.length = (np.repeat(start, count) + place)[order], size[order]
        self.last = self.start + self.length - 1
        at = np.empty(len(order), np.int64)
        at[order] = np.arange(len(order))
        self.cut = np.flatnonzero(np.repeat(count > 1, count)[order])
        first = first[np.argsort(-count, kind="stable")]
        longer = np.searchsorted(np.sort(-count), -np.arange(1, count.max(initial=1)), "left")
        self.follows = [(at[first[:m] + j], at[first[:m] + j + 1]) for j, m in enumerate(longer)]

    def steps(self, only: np.ndarray | slice = slice(None)) -> list[np.ndarray]:
        """For each position in a block, the tokens there; blocks that have ended are left out."""
        start, length = self.start[only], self.length[only]
        active = np.searchsorted(-length, -np.arange(length.max(initial=0)), "left")
        return [start[:m] + t for t, m in enumerate(active)]


@dataclass
class ChainField:
    """``emit[feature, label]`` and ``move[label, next label]`` are log weights."""

    emit: np.ndarray
    move: np.ndarray

    @property
    def labels(self) -> int:
        return self.emit.shape[1]

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = self.emit[features[:, 0]]
        for k in range(1, features.shape[1]):
            total = total + self.emit[features[:, k]]
        return total

    def _borders(self, psi: np.ndarray, step: np.ndarray, blocks: _Blocks) -> tuple[np.ndarray, np.ndarray]:
        """What each block gets from the tokens before it and from those behind it."""
        ahead, behind = np.ones((2, len(blocks.start), self.labels), psi.dtype)
        if not blocks.follows:
            return ahead, behind
        effect = np.zeros((len(blocks.start), self.labels, self.labels), psi.dtype)
        now = np.tile(np.eye(self.labels, dtype=psi.dtype), (len(blocks.cut), 1, 1))
        for t, at in enumerate(blocks.steps(blocks.cut)):
            moved = (now[:len(at)] @ step if t else now[:len(at)]) * psi[at][:, None, :]
            now[:len(at)] = moved / moved.max(axis=(1, 2), keepdims=True)
        effect[blocks.cut] = now
        for one, after in blocks.follows:
            sent = np.einsum("bi,bij->bj", ahead[one], effect[one]) @ step
            ahead[after] = sent / sent.sum(axis=1, keepdims=True)
        for one, after in reversed(blocks.follows):
            sent = np.einsum("bij,bj->bi", effect[after], behind[after]) @ step.T
            behind[one] = sent / sent.sum(axis=1, keepdims=True)
        return ahead, behind

    def marginals(self, features: np.ndarray, start: np.ndarray, length: np.ndarray,
                  moves: np.ndarray | None = None) -> np.ndarray:
        """Probability of each label at each token, by the forward-backward recursions.

        ``moves``, if given, gets the expected number of each label transition added.
        """
        def count(before: np.ndarray, arriving: np.ndarray) -> None:
            pair = before[:, :, None] * step[None] * arriving[:, None, :]
            np.add(moves, (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0), out=moves)

        score = self.scores(features)
        psi = np.exp(score - score.max(axis=1, keepdims=True, initial=-np.inf))
        step = np.exp(self.move)
        blocks = _Blocks(start, length)
        now, back = self._borders(psi, step, blocks)
        steps = blocks.steps()
        out = np.empty_like(psi)
        for t, at in enumerate(steps):
            now = (now[:len(at)] @ step if t else now) * psi[at]
            now = now / now.sum(axis=1, keepdims=True)
            out[at] = now
        tail = out[blocks.last]
        both = tail * back
        out[blocks.last] = both / both.sum(axis=1, keepdims=True)
        for ahead in reversed(steps[1:]):
            m, at = len(ahead), ahead - 1
            arriving = psi[ahead] * back[:m]
            before = out[at]
            if moves is not None:
                count(before, arriving)
            behind = arriving @ step.T
            behind /= behind.sum(axis=1, keepdims=True)
            back[:m] = behind
            both = before * behind
            out[at] = both / both.sum(axis=1, keepdims=True)
        if moves is not None:
            for one, after in blocks.follows:
                count(tail[one], psi[blocks.start[after]] * back[after])
        return out

    def best(self, features: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The likeliest label sequence of each chain (Viterbi)."""
        score = self.scores(features)
        blocks = _Blocks(start, length)
        n = len(blocks.start)
        last = np.zeros((n, self.labels), score.dtype)
        if blocks.follows:
            # Best score of each first and last label of a block.
            effect = np.zeros((n, self.labels, self.labels), score.dtype)
            now = np.tile(np.where(np.eye(self.labels) > 0, 0, -np.inf).astype(score.dtype), (len(blocks.cut), 1, 1))
            for t, at in enumerate(blocks.steps(blocks.cut)):
                m = len(at)
                now[:m] = (now[:m, :, :, None] + self.move).max(axis=2) + score[at][:, None] if t else now[:m] + score[at][:, None]
            effect[blocks.cut] = now
            for one, after in blocks.follows:
                ends = (last[one][:, :, None] + effect[one]).max(axis=1)
                enters = (ends[:, :, None] + self.move).max(axis=1)
                last[after] = enters - enters.max(axis=1, keepdims=True)
        came = np.zeros((len(score), self.labels), np.int8)
        # The label at the start of the best path to each label.
        head = np.tile(np.arange(self.labels), (n, 1))
        steps = blocks.steps()
        for t, at in enumerate(steps):
            m = len(at)
            if t:
                paths = last[:m, :, None] + self.move[None]
                came[at] = paths.argmax(axis=1)
                head[:m] = np.take_along_axis(head[:m], came[at].astype(np.int64), axis=1)
                last[:m] = paths.max(axis=1) + score[at]
            else:
                last += score[at]
        state = last.argmax(axis=1)
        for one, after in reversed(blocks.follows):
            state[one] = (last[one] + self.move[:, head[after, state[after]]].T).argmax(axis=1)
        label = np.zeros(len(score), np.int8)
        for t in range(len(steps) - 1, -1, -1):
            at = steps[t]
            m = len(at)
            label[at] = state[:m]
            if t:
                state[:m] = came[at, state[:m]]
        return label


def fit(features: np.ndarray, label: np.ndarray, start: np.ndarray, length: np.ndarray,
        buckets: int, labels: int, epochs: int = 30, rate: float = 0.3,
        decay: float = 1e-6) -> ChainField:
    """Maximise the conditional likelihood of ``label`` by Adam over the whole sample."""
    n = max(len(features), 1)
    model = ChainField(np.zeros((buckets, labels), np.float32), np.zeros((labels, labels), np.float32))
    follows = np.ones(len(label), bool)
    follows[start] = False
    here = np.flatnonzero(follows)
    seen = np.zeros((labels, labels))
    np.add.at(seen, (label[here - 1], label[here]), 1)
    truth = np.eye(labels, dtype=np.float32)[label]
    first = [np.zeros_like(model.emit), np.zeros_like(model.move)]
    second = [np.zeros_like(model.emit), np.zeros_like(model.move)]
    for epoch in range(1, epochs + 1) if len(features) else ():
        moves = np.zeros((labels, labels))
        wrong = truth - model.marginals(features, start, length, moves)
        slope = np.zeros((buckets, labels))
        for k in range(features.shape[1]):
            for y in range(labels):
                slope[:, y] += np.bincount(features[:, k], wrong[:, y], buckets)
        for i, (weight, g) in enumerate(((model.emit, slope / n), (model.move, (seen - moves) / n))):
            g = (g - decay * weight).astype(np.float32)
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            weight += (rate * (first[i] / (1 - 0.9**epoch))
                       / (np.sqrt(second[i] / (1 - 0.99**epoch)) + 1e-7)).astype(np.float32)
    return model
