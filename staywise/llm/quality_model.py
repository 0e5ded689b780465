"""Document quality from random-indexing word vectors and a small neural network.

Every word has a fixed sparse random index vector, and its word vector is the sum of the index
vectors of its neighbours in all documents. Words that are new, or too rare for a vector of their
own, share one with the words of the same ending. A document is pooled to the mean of its word
vectors and to the mean product of neighbouring index vectors, which shows how it repeats itself.
A two-layer network turns that into a score; a temperature fitted on rows that the network has
not seen makes the score a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.llm.sampling import labelled_sample
from staywise.llm.words import SPACED, Words, chunks, mix

ENDINGS = 1 << 14
SIZE = 32
NONZERO = 4
WINDOW = 2
BLOCK = 200_000
_UPPER = np.array([65 <= b < 91 for b in range(256)], np.int64)


@lru_cache(maxsize=1)
def index_vectors(forms: int) -> np.ndarray:
    """A few entries of +1 and -1 in each form's vector, the same on every machine."""
    out = np.zeros((forms, SIZE), np.int8)
    seed = mix(np.arange(forms * NONZERO, dtype=np.uint64)).reshape(forms, NONZERO)
    for k in range(NONZERO):
        place = (seed[:, k] % np.uint64(SIZE)).astype(int)
        out[np.arange(forms), place] = np.where(seed[:, k] >> np.uint64(63), 1, -1)
    return out


def _forms(words: Words, vocabulary: np.ndarray) -> np.ndarray:
    """The place of each word in the sorted vocabulary; behind it, a number for the endings of others.

    An ending is the last three bytes and the use of capitals.
    """
    key = np.minimum(words.counts(_UPPER), 2).astype(np.uint64)
    for back in (1, 2, 3):
        at = words.end - back
        key = key * np.uint64(257) + np.where(at >= words.start, words.data[np.maximum(at, 0)], 0).astype(np.uint64)
    ending = len(vocabulary) + (mix(key) & np.uint64(ENDINGS - 1)).astype(np.int64)
    if not len(vocabulary):
        return ending
    place = np.minimum(np.searchsorted(vocabulary, words.key), len(vocabulary) - 1)
    return np.where(vocabulary[place] == words.key, place, ending)


def _pooled(raws: list[bytes], vocabulary: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    words = Words(raws, SPACED)
    form, index = _forms(words, vocabulary), index_vectors(len(vectors))
    count = np.bincount(words.text, minlength=len(raws))
    out = np.zeros((len(raws), 2 * SIZE + 2), np.float64)
    for at in range(0, len(form), BLOCK):
        own, text = form[at:at + BLOCK], words.text[at:at + BLOCK]
        opens = np.flatnonzero(np.diff(text, prepend=-1))
        after = form[at + 1:at + BLOCK + 1]
        pair = index[own].astype(np.float32)
        pair[:len(after)] *= index[after]
        pair[len(after):] = 0
        # The last word of a text has no next one.
        pair[:len(after)][words.text[at + 1:at + BLOCK + 1] != text[:len(after)]] = 0
        out[text[opens], :SIZE] += np.add.reduceat(vectors[own], opens, axis=0)
        out[text[opens], SIZE:2 * SIZE] += np.add.reduceat(pair, opens, axis=0)
    out[:, :2 * SIZE] /= np.maximum(count, 1)[:, None]
    out[:, -2] = np.log1p(count) / 5
    out[:, -1] = count == 0
    return out


@dataclass
class QualityModel:
    vocabulary: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.tanh((pooled - self.centre) / self.spread @ w1 + b1) @ w2 + b2[0]

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Probability of label 1 for each text; null counts as empty."""
        parts = [self.logits(_pooled(raws, self.vocabulary, self.vectors)) for _, raws in chunks(texts)]
        z = np.concatenate(parts) / self.temperature if parts else np.empty(0)
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _larger_tasks(docs: DataFrame, together: int = 8) -> DataFrame:
    """The texts in fewer tasks, but one per core at least.

    Each task sends a row for every word it has seen, so their number decides what is shuffled.
    """
    texts = docs.select("text")
    return texts.coalesce(max(docs.sparkSession.sparkContext.defaultParallelism, texts.rdd.getNumPartitions() // together))


def frequent_words(docs: DataFrame, most: int) -> np.ndarray:
    """Sorted hashes of the ``most`` words that occur most often in all texts."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = [Words(raws, SPACED).key for _, raws in chunks(list(batch["text"]))]
            key, times = np.unique(np.concatenate(keys or [np.empty(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"key": key.view(np.int64), "times": times})

    counts = _larger_tasks(docs).mapInPandas(count, "key long, times long").groupBy("key").agg(
        F.sum("times").alias("times"))
    top = counts.orderBy(F.desc("times"), "key").limit(most).select("key").toArrow()
    return np.sort(top["key"].to_numpy().astype(np.int64).view(np.uint64))


def _neighbour_sums(raws: list[bytes], vocabulary: np.ndarray, total: np.ndarray) -> None:
    """Add the index vectors of every word's neighbours in its text to the word's row of ``total``."""
    words = Words(raws, SPACED)
    if not len(words):
        return
    form = _forms(words, vocabulary)
    own = index_vectors(len(total))[form]
    around = np.zeros_like(own)
    for step in range(1, WINDOW + 1):
        same = (words.text[step:] == words.text[:-step])[:, None]
        around[:-step] += own[step:] * same
        around[step:] += own[:-step] * same
    order = np.argsort(form, kind="stable")
    heads = np.flatnonzero(np.diff(form[order], prepend=-1))
    total[form[order[heads]]] += np.add.reduceat(around[order].astype(np.int32), heads, axis=0)


def word_vectors(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """A vector for each word of the vocabulary and each ending, from all texts."""
    forms = len(vocabulary) + ENDINGS
    names = [f"v{i}" for i in range(SIZE)]

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((forms, SIZE), np.int32)
        for batch in batches:
            for _, raws in chunks(list(batch["text"])):
                _neighbour_sums(raws, vocabulary, total)
        used = np.flatnonzero(total.any(axis=1))
        for at in range(0, len(used), 10_000):
            part = used[at:at + 10_000]
            out = pd.DataFrame(total[part], columns=names)
            out.insert(0, "form", part)
            yield out

    sums = _larger_tasks(docs).mapInPandas(add, "form long, " + ", ".join(f"{n} int" for n in names))
    # One row per form, however many documents there are.
    rows = sums.groupBy("form").agg(*(F.sum(n).cast("float").alias(n) for n in names)).toArrow()
    vectors = np.zeros((forms, SIZE), np.float32)
    place = rows["form"].to_numpy()
    for i, name in enumerate(names):
        vectors[place, i] = rows[name].to_numpy()
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _train(x: np.ndarray, y: np.ndarray, hidden: int, epochs: int, rate: float = 0.01) -> list[np.ndarray]:
    """Cross-entropy by Adam in batches, both classes weighing the same."""
    random = np.random.default_rng(3)
    layers = [random.normal(0, x.shape[1]**-0.5, (x.shape[1], hidden)), np.zeros(hidden),
              random.normal(0, hidden**-0.5, hidden), np.zeros(1)]
    first, second, step = [0 * w for w in layers], [0 * w for w in layers], 0
    for _ in range(epochs):
        for rows in np.array_split(random.permutation(len(x)), max(1, len(x) // 128)):
            w1, b1, w2, b2 = layers
            inner = np.tanh(x[rows] @ w1 + b1)
            wrong = (1 / (1 + np.exp(-np.clip(inner @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
            back = wrong[:, None] * w2 * (1 - inner**2)
            step += 1
            for i, g in enumerate((x[rows].T @ back, back.sum(0), inner.T @ wrong, wrong.sum(keepdims=True))):
                g = g + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * g
                second[i] = 0.999 * second[i] + 0.001 * g * g
                layers[i] = layers[i] - rate * (first[i] / (1 - 0.9**step)) / (
                    np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, per_class: int = 3000, hidden: int = 24,
                epochs: int = 40, most_words: int = 1 << 18) -> QualityModel:
    """Fit word vectors on all documents and the network on labelled ones.

    ``labels`` has doc_id and label; the network sees at most ``per_class`` documents of each label.
    The ``most_words`` most frequent words have vectors of their own, which every task holds.
    Every fifth row of the sample only sets the temperature. Without labels of both kinds every
    score is one half.
    """
    sample = labelled_sample(docs, labels, per_class)
    texts, y = list(sample["text"]), sample["label"].to_numpy(float)
    width = 2 * SIZE + 2
    if len(set(y)) < 2:
        nothing = [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)]
        return QualityModel(np.empty(0, np.uint64), np.zeros((ENDINGS, SIZE), np.float32), np.zeros(width),
                            np.ones(width), nothing)
    vocabulary = frequent_words(docs, most_words)
    vectors = word_vectors(docs, vocabulary)
    x = np.concatenate([_pooled(raws, vocabulary, vectors) for _, raws in chunks(texts)])
    centre, spread = x.mean(0), x.std(0) + 1e-3
    held = np.random.default_rng(9).permutation(len(x)) % 5 == 0
    layers = _train(((x - centre) / spread)[~held], y[~held], hidden, epochs)
    model = QualityModel(vocabulary, vectors, centre, spread, layers)
    if held.any():
        z = model.logits(x[held])
        grid = np.geomspace(0.5, 10, 40)
        loss = [np.logaddexp(0, np.where(y[held] == 1, -z, z) / t).mean() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality`` (0 to 1) to every row. Null texts score as empty ones."""
    @F.pandas_udf("double")
    def judged(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(list(text)))

    return docs.withColumn("quality", judged("text"))
