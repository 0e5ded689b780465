"""Secrets in texts: fixed patterns, and a linear-chain conditional random field beside them.

The field labels each white-space token as outside, beginning or inside of a secret. It knows the
token's shape, its beginning, its neighbours and how the whole text looks. Its training labels are
the spans that the patterns find in a bounded sample of documents with and without them. Since those
all stand beside the names that the patterns know, the sample also holds copies of documents with made
secrets, of many alphabets and lengths, beside any word. So the field finds secrets that no pattern names.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.chain import ChainField, chains, fit
from staywise.llm.sampling import labelled_sample
from staywise.llm.tables import stored
from staywise.llm.words import SPACED, Words, chunks, mix

#: Kinds in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_RUN = b"h" * 24
_AS_HEX = bytes(ord("h") if chr(b) in "0123456789abcdef" else 32 for b in range(256))

#: Texts in which a pattern may find something, for Spark's own regular expressions.
SUSPECT = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6}"""
           r"|AKIA[A-Z0-9]{16}|[0-9a-f]{24}")

#: Characters of made secrets, and how they stand beside another word of the text.
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", string.digits + string.ascii_lowercase,
             string.digits + string.ascii_uppercase, string.digits + string.ascii_letters,
             string.digits + string.ascii_letters + "+/", string.digits + string.ascii_letters + "-_")
FORMS = ("{secret}", "{word} {secret}", "{word}={secret}", "{word}: {secret}", '{word} = "{secret}"', "{word}: '{secret}'")

BUCKETS = 1 << 16
OUTSIDE, BEGIN, INSIDE = range(3)
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets named by a pattern, with code-point offsets, by start and kind."""
    found = []
    small = text.lower()
    if any(name in small for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if HEX_RUN in text.encode("ascii", "replace").translate(_AS_HEX):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return _sorted(found)


def _sorted(spans: Iterable[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


#: Kinds of bytes: digits, upper case, lower case (with all of other alphabets), other visible ASCII, the rest.
_KIND = np.where(np.arange(256) < 128, 4, 2)
for _i, _has in enumerate((str.isdigit, str.isupper, str.islower, lambda c: c > " " and not c.isalnum())):
    _KIND[[b for b in range(128) if _has(chr(b))]] = _i
_DIGIT = (_KIND == 0).astype(np.int64)
#: Marks that tell addresses, links, dates and assignments from secrets, one bit each.
_MARKS = np.zeros(256, np.uint8)
for _i, _marks in enumerate(("@", ".", "/", ":", "=", "-", "\"'", "#$%&*|")):
    _MARKS[[ord(c) for c in _marks]] = 1 << _i


def _level(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """0 for none, 1 to 3 for thirds, 4 for all."""
    return np.where(part == 0, 0, np.where(part >= whole, 4, 1 + np.minimum(2, 3 * part // np.maximum(whole, 1))))


def _features(words: Words) -> np.ndarray:
    """Buckets of each token's shape, beginning, neighbours' names and shapes, and text."""
    n = len(words)
    if not n:
        return np.empty((0, 9), np.int32)
    size = words.end - words.start
    counts = [words.counts((_KIND == i).astype(np.int64)) for i in range(4)]
    length = np.minimum(np.log2(size + 1) * 2, 15).astype(np.int64)
    shape = length
    for part in counts:
        shape = shape * 5 + _level(part, size)
    # Random characters change their kind far more often than words, numbers and dates.
    kind = _KIND[words.data]
    changes = np.concatenate([[0], np.cumsum(kind[1:] != kind[:-1])])
    mixed = length * 8 + np.minimum(8 * (changes[words.end - 1] - changes[words.start]) // size, 7)
    marks = np.bitwise_or.reduceat(_MARKS[words.data], words.start).astype(np.int64)
    digits = np.bincount(words.text, counts[0], words.texts) / np.maximum(
        np.bincount(words.text, size, words.texts), 1)
    texture = np.minimum(np.log2(digits * 256 + 1), 8).astype(np.int64)[words.text]
    around = np.concatenate([[-1], shape, [-1]])
    name = np.concatenate([[np.uint64(0)], words.key, [np.uint64(0)]])
    columns = [shape, words.prefix_key(4, SPACED), around[:n], around[2:], name[:n], name[2:], length * 16 + texture,
               mixed, marks * 128 + mixed]
    return np.stack([(mix(np.asarray(c).astype(np.uint64) ^ np.uint64(k << 56)) & np.uint64(BUCKETS - 1)).astype(np.int32)
                     for k, c in enumerate(columns)], axis=1)


def _lines(words: Words) -> tuple[np.ndarray, np.ndarray]:
    if not len(words):
        return chains(np.empty(0, bool))
    ends = np.add.reduceat((words.data == 10).astype(np.int64), words.start)
    return chains(np.concatenate([[True], ends[:-1] > 0]))


def _token_labels(words: Words, texts: Sequence[str], spans: Sequence[list[tuple[int, int]]]) -> np.ndarray:
    """Outside, beginning or inside, from each text's spans in code points."""
    label = np.zeros(len(words), np.int64)
    for i, (text, own) in enumerate(zip(texts, spans, strict=True)):
        for start, end in own:
            first = words.text_start[i] + len(text[:start].encode("utf-8", "surrogatepass"))
            last = first + len(text[start:end].encode("utf-8", "surrogatepass"))
            a, b = np.searchsorted(words.end, first, "right"), np.searchsorted(words.start, last, "left")
            label[a] = label[a] or BEGIN
            label[a + 1:b] = INSIDE
    return label


def with_made_secrets(text: str, random: np.random.Generator) -> tuple[str, list[tuple[int, int]]]:
    """The text with a random secret about every 100 words, and where they are."""
    borders = [m.start() for m in re.finditer(r"(?<=[^\s])(?=\s|\Z)", text)]
    if not borders:
        return text, []
    parts, spans, size, done = [], [], 0, 0
    for at in np.unique(random.choice(borders, 1 + len(borders) // 100)).tolist():
        secret = "".join(random.choice(list(ALPHABETS[random.integers(len(ALPHABETS))]), random.integers(12, 65)))
        other = borders[random.integers(len(borders))]
        word = text[max(0, other - 40):other].split()[-1]
        before, after = FORMS[random.integers(len(FORMS))].format(word=word, secret="\0").split("\0")
        lead = text[done:at] + " " + before
        parts += [lead, secret, after]
        spans.append((size + len(lead), size + len(lead) + len(secret)))
        size += len(lead) + len(secret) + len(after)
        done = at
    return "".join([*parts, text[done:]]), spans


def fit_secrets(docs: DataFrame, per_class: int = 1500, max_tokens: int = 250_000, max_chars: int = 50_000,
                seed: int = 11) -> ChainField:
    """Fit on at most ``per_class`` documents that a pattern may match and as many others.

    They are chosen by a hash of doc_id from all documents of at most ``max_chars`` characters. All lines
    with a secret count, and others up to ``max_tokens`` tokens. Without documents the field tags nothing.
    """
    suspect = stored(docs.select("doc_id", F.col("text").rlike(SUSPECT).cast("int").alias("label")), "suspects")
    sample = labelled_sample(docs.where(F.length("text") <= max_chars), suspect, per_class, seed)
    random = np.random.default_rng(seed)
    texts, spans, made = [], [], []
    for text in sample["text"]:
        known = [(a, b) for _, a, b in pattern_spans(text)]
        texts.append(text)
        spans.append(known)
        made.append(False)
        if not known:
            text, known = with_made_secrets(text, random)
            texts.append(text)
            spans.append(known)
            made.append(True)
    features, labels, lengths, size = [], [], [], 0
    for first, raws in chunks(texts):
        words = Words(raws, SPACED)
        start, length = _lines(words)
        if not len(start):
            continue
        own = slice(first, first + len(raws))
        label = _token_labels(words, texts[own], spans[own])
        marked = np.add.reduceat(label, start) > 0
        share = mix(words.key[start]) < np.uint64(2**64 // 12)
        # Lines with digits are the ones that look like secrets, so they teach most.
        digits = np.add.reduceat(words.counts(_DIGIT), start) > 0
        other = (share | digits) & ~np.array(made[own])[words.text[start]] & (size < max_tokens)
        line = np.flatnonzero(marked | other)
        token = np.repeat(start[line] - np.cumsum(length[line]) + length[line], length[line]) + np.arange(length[line].sum())
        features.append(_features(words)[token])
        labels.append(label[token])
        lengths.append(length[line])
        size += len(token)
    if not size or not any(x.any() for x in labels):
        emit = np.zeros((BUCKETS, 3), np.float32)
        emit[:, OUTSIDE] = 1
        return ChainField(emit, np.zeros((3, 3), np.float32))
    features, labels, lengths = map(np.concatenate, (features, labels, lengths))
    return fit(features, labels, np.cumsum(lengths) - lengths, lengths, BUCKETS, 3)


def tagged_spans(texts: list[str | None], field: ChainField) -> list[list[tuple[str, int, int]]]:
    """Runs of tokens that the field decodes as secrets, in code points."""
    out: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    for first, raws in chunks(texts):
        words = Words(raws, SPACED)
        label = field.best(_features(words), *_lines(words))
        hits = np.flatnonzero(label != OUTSIDE)
        if not len(hits):
            continue
        same = np.diff(hits, prepend=-2) == 1
        same &= (label[hits] == INSIDE) & (words.text[hits] == words.text[hits - 1])
        heads = np.flatnonzero(~same)
        begin, end = hits[heads], hits[np.append(heads[1:], len(hits)) - 1]
        for text in np.unique(words.text[begin]):
            own = words.text[begin] == text
            a = words.char_offsets(text, words.start[begin[own]])
            b = words.char_offsets(text, words.end[end[own]])
            out[first + text] = [("tagged", int(x), int(y)) for x, y in zip(a, b, strict=True)]
    return out


def find_secrets(docs: DataFrame, field: ChainField) -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) in code points, by start and kind.

    Spans of kind ``tagged`` are those that the field adds; they never overlap a pattern's span.
    Null and empty texts have none.
    """
    @F.pandas_udf(SPANS)
    def spans(text: pd.Series) -> pd.Series:
        texts = [t if isinstance(t, str) else "" for t in text]
        out = []
        for own, tagged in zip(texts, tagged_spans(texts, field), strict=True):
            fixed = pattern_spans(own)
            more = [t for t in tagged if all(t[2] <= a or t[1] >= b for _, a, b in fixed)]
            out.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in _sorted(fixed + more)])
        return pd.Series(out, dtype=object)

    return docs.withColumn("secrets", spans("text"))


def span_list(spans: Column) -> Column:
    """kind:start:end of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def cut(done: Column, span: Column) -> Column:
        fresh = span["start"] >= done["at"]
        return F.struct(
            F.when(fresh, F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, (
                span["start"] - done["at"]).cast("int")), F.lit(mark))).otherwise(done["text"]).alias("text"),
            F.greatest(span["end"], done["at"]).alias("at"))

    def rest(done: Column) -> Column:
        return F.concat(done["text"], F.substring(text, done["at"].cast("int") + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
