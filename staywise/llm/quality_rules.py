"""Quality rules: text statistics and a decision list learned from labelled documents.

Sequential covering grows one conjunction of thresholds after the other, each on the junk that
the earlier ones left, and prunes it on rows that it was not grown on. The rules become one ordered
conditional expression, so applying them is plain column arithmetic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.tables import words_of

SYMBOLS = "#*$%&|<>"
WINDOW = 8
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: What the rules compare, each from the columns that ``text_statistics`` adds.
FEATURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "upper_share": "n_upper / word_chars",
    "repeated_lines": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
}


def _without(text: Column, characters: str) -> Column:
    """Number of code points that are not among ``characters``."""
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_upper, n_dup_lines and n_repeat_words (all long).

    n_dup_lines counts lines with a word that equal an earlier line. n_repeat_words counts the
    words covered by 8-word windows that the text holds twice or more. A null text has zeros.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chars = F.length(text)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    step = docs.withColumns({
        "_words": words_of(F.col("text")), "_lines": lines,
        "word_chars": _without(text, " \t\n\x0b\f\r").cast("long"),
        "n_symbols": (chars - _without(text, SYMBOLS)).cast("long"),
        "n_upper": (chars - _without(text, UPPER)).cast("long")})
    step = step.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.when(F.size("_words") > WINDOW, F.transform(
            F.sequence(F.lit(1), F.size("_words") - WINDOW + 1),
            lambda i: F.xxhash64(F.slice("_words", i, WINDOW))))})
    # Only texts that repeat a window need to find out where.
    step = step.withColumn("_sorted", F.when(
        F.size("_windows") > F.size(F.array_distinct("_windows")),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    step = step.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda w, i: F.coalesce(F.get("_sorted", i - 1)["hash"] == w["hash"], F.lit(False))
                 | F.coalesce(F.get("_sorted", i + 1)["hash"] == w["hash"], F.lit(False))),
        lambda w: w["at"])))
    # Each window covers the words up to the next one's start, and the last covers all its words.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(
            F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
        F.lit(0), lambda total, more: total + more)
    return step.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop(
        "_words", "_lines", "_windows", "_sorted", "_starts")


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        values = x[:, list(FEATURES).index(self.feature)]
        return values > self.threshold if self.above else values <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([c.holds(x) for c in rule], initial=True, axis=0) & np.ones(len(x), bool)


def _grow(x: np.ndarray, junk: np.ndarray, most: int = 3) -> Rule:
    """Add the condition with the highest information gain until no clean row is covered."""
    rule: Rule = ()
    inside = np.ones(len(x), bool)
    while len(rule) < most and (inside & ~junk).any():
        p, n = (inside & junk).sum(), (inside & ~junk).sum()
        best = (0.0, None)
        for k, feature in enumerate(FEATURES):
            values = x[inside, k]
            for threshold in np.unique(np.quantile(values, np.linspace(0.01, 0.99, 99), method="lower")):
                over = values > threshold
                for above, hit in ((True, over), (False, ~over)):
                    good = (hit & junk[inside]).sum()
                    if good:
                        gain = good * (np.log2(good / hit.sum()) - np.log2(p / (p + n)))
                        if gain > best[0] + 1e-9:
                            best = (gain, Condition(feature, above, float(threshold)))
        if best[1] is None:
            break
        rule += (best[1],)
        inside &= best[1].holds(x)
    return rule


def learn_rules(x: np.ndarray, junk: np.ndarray, precision: float = 0.9, most: int = 12) -> list[Rule]:
    """Rules that mark junk, from rows of ``FEATURES``. Two thirds grow them, one third prunes."""
    third = np.random.default_rng(1).permutation(len(x)) % 3 == 0
    left = np.ones(len(x), bool)
    rules: list[Rule] = []
    while len(rules) < most and (left & junk & ~third).sum() >= 3:
        rule = _grow(x[left & ~third], junk[left & ~third])
        check = left & third

        def worth(part: Rule) -> float:
            hit = _covers(part, x[check])
            good = (hit & junk[check]).sum()
            return (2 * good - hit.sum()) / max(hit.sum(), 1)

        rule = max((rule[:k] for k in range(len(rule), 0, -1)), key=worth, default=())
        hit = left & _covers(rule, x)
        if not rule or (hit & junk).sum() < precision * hit.sum():
            break
        rules.append(rule)
        left &= ~hit
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000, seed: int = 23) -> list[Rule]:
    """Learn from at most ``sample_rows`` labelled documents; label 0 in (doc_id, label) is junk."""
    chosen = (labels.where("doc_id is not null and label in (0, 1)").select("doc_id", "label")
              .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id").limit(sample_rows))
    # At most ``sample_rows`` short rows.
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = text_statistics(known).where("n_words > 0").select(
        "doc_id", "label", *(F.expr(sql).cast("double") for sql in FEATURES.values())).collect()
    if not rows:
        return []
    table = np.array(sorted(tuple(r) for r in rows), float)
    return learn_rules(table[:, 2:], table[:, 1] == 0)


def is_junk(rules: list[Rule]) -> Column:
    """The decision list over the columns of ``text_statistics``: true where a rule fires.

    Texts without words are junk.
    """
    verdict = F.when(F.col("n_words") == 0, True)
    for rule in rules:
        verdict = verdict.when(F.expr(" and ".join(c.sql() for c in rule)), True)
    return verdict.otherwise(False)
