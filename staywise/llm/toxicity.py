"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents carry labels, so the tokens' labels are derived first: a word, or the
beginning of a word, that many toxic documents share and clean ones hardly hold marks the
tokens it occurs in. The field is fitted on those tokens. Its forward-backward marginals give
each token's probability of being toxic; a document's score comes from their sum and maximum.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staywise.llm.chain import ChainField, chains, fit
from staywise.llm.sampling import labelled_sample
from staywise.llm.words import PLAIN, Words, chunks

BUCKETS = 1 << 19
PREFIXES = (4, 6)
#: Bytes that end a sentence, and with it a chain.
STOPS = np.isin(np.arange(256), list(b"\n.!?")).astype(np.int64)

RESULT = T.StructType([
    T.StructField("score", T.DoubleType()),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType()),
        T.StructField("probability", T.DoubleType())])))])


def _units(words: Words) -> np.ndarray:
    """Hashes of each word and of its beginnings, one column each."""
    return np.stack([words.key, *(words.prefix_key(k, PLAIN) for k in PREFIXES)], axis=1)


def _features(units: np.ndarray) -> np.ndarray:
    return (units & np.uint64(BUCKETS - 1)).astype(np.int32)


def _sentences(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Chains: sentences, cut at document borders."""
    if not len(words):
        return chains(np.empty(0, bool))
    stops = np.add.reduceat(STOPS[words.data], words.start)
    breaks = np.concatenate([[True], stops[:-1] > 0])
    return chains(breaks)


def _distinct_documents(words: Words) -> np.ndarray:
    """One document of each group of near copies, by four minimum hashes of its words.

    Copies would otherwise make any word of an often copied document look telling.
    """
    kept = np.ones(words.texts, bool)
    smallest = np.full((words.texts, 4), np.iinfo(np.uint64).max, np.uint64)
    for j in range(4):
        np.minimum.at(smallest[:, j], words.text, words.key * np.uint64(2 * j + 3) ^ np.uint64(j * 0x51ED2701))
    for pair in ((0, 1), (2, 3)):
        rows = pd.DataFrame(smallest[:, pair])
        kept &= ~rows.duplicated().to_numpy()
    return kept


def _token_labels(units: np.ndarray, text: np.ndarray, toxic: np.ndarray,
                  counted: np.ndarray) -> np.ndarray:
    """1 for tokens in toxic documents whose word or beginning tells toxic documents apart."""
    n_toxic, n_clean = int((toxic & counted).sum()), int((~toxic & counted).sum())
    least = max(3, n_toxic // 40)
    found = np.zeros(len(text), bool)
    for unit in units.T:
        ids, unit_no = np.unique(unit, return_inverse=True)
        pairs = np.unique(unit_no.astype(np.int64) * len(toxic) + text)
        of_unit, of_text = pairs // len(toxic), pairs % len(toxic)
        use = counted[of_text]
        bad = np.bincount(of_unit[use & toxic[of_text]], minlength=len(ids))
        good = np.bincount(of_unit[use & ~toxic[of_text]], minlength=len(ids))
        telling = (bad >= least) & (bad * max(n_clean, 1) >= 30 * good * max(n_toxic, 1))
        found |= telling[unit_no]
    return (found & toxic[text]).astype(np.int64)


def _summary(chance: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """Per document: constant, log of the expected toxic tokens, highest marginal."""
    expected = np.bincount(text, chance, texts)
    highest = np.zeros(texts)
    np.maximum.at(highest, text, chance)
    return np.stack([np.ones(texts), np.log1p(expected), highest], axis=1)


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Penalised logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - penalty * w)
    return w


@dataclass
class ToxicityModel:
    field: ChainField
    weights: np.ndarray

    def score(self, texts: list[str | None], least: float = 0.5) -> tuple[np.ndarray, list[list]]:
        """A score per text, and its spans (start, end, probability) of at least ``least``."""
        scores = np.empty(len(texts))
        spans: list[list] = [[] for _ in texts]
        for first, raws in chunks(texts):
            words = Words(raws, PLAIN)
            chance = self.field.marginals(_features(_units(words)), *_sentences(words))[:, 1]
            z = _summary(chance, words.text, len(raws)) @ self.weights
            scores[first:first + len(raws)] = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            hits = np.flatnonzero(chance >= least)
            for text in np.unique(words.text[hits]):
                own = hits[words.text[hits] == text]
                begin, end = (words.char_offsets(text, x[own]) for x in (words.start, words.end))
                spans[first + text] = [(int(b), int(e), float(p))
                                       for b, e, p in zip(begin, end, chance[own], strict=True)]
        return scores, spans


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2500,
                 max_tokens: int = 400_000) -> ToxicityModel:
    """Fit on at most ``per_class`` documents of each label; ``labels`` has doc_id and label.

    The field sees every sentence with a marked token and others up to ``max_tokens`` tokens.
    Without labelled documents every score is one half.
    """
    sample = labelled_sample(docs, labels, per_class)
    toxic = sample["label"].to_numpy(dtype=int) == 1
    units, text, begin, length, offset, kept = [], [], [], [], 0, []
    for first, raws in chunks(list(sample["text"])):
        words = Words(raws, PLAIN)
        start, size = _sentences(words)
        units.append(_units(words))
        text.append(words.text + first)
        begin.append(start + offset)
        length.append(size)
        kept.append(_distinct_documents(words))
        offset += len(words)
    if not offset:
        return ToxicityModel(ChainField(np.zeros((BUCKETS, 2), np.float32), np.zeros((2, 2), np.float32)),
                             np.zeros(3))
    units, text, begin, length, kept = map(np.concatenate, (units, text, begin, length, kept))
    label = _token_labels(units, text, toxic, kept)
    features = _features(units)
    marked = np.add.reduceat(label, begin) > 0
    order = np.lexsort((np.random.default_rng(5).permutation(len(begin)), ~marked))
    chosen = np.sort(order[np.cumsum(length[order]) <= max(max_tokens, length[order[0]])])
    size = length[chosen]
    new_start = np.cumsum(size) - size
    token = np.repeat(begin[chosen] - new_start, size) + np.arange(size.sum())
    field = fit(features[token], label[token], new_start, size, BUCKETS, 2)
    chance = field.marginals(features, begin, length)[:, 1]
    return ToxicityModel(field, _logistic(_summary(chance, text, len(toxic)), toxic.astype(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_spans (code-point start, end, probability) to documents.

    Null texts score as empty ones and have no spans; every row is kept as it is.
    """
    @F.pandas_udf(RESULT)
    def judged(text: pd.Series) -> pd.DataFrame:
        score, spans = model.score(list(text))
        return pd.DataFrame({"score": score, "spans": spans})

    result = docs.withColumn("_judged", judged("text"))
    return (result.withColumn("toxicity", F.col("_judged.score"))
            .withColumn("toxic_spans", F.col("_judged.spans")).drop("_judged"))
