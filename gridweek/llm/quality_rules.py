"""Quality filter learned as a decision list over text statistics.

Sequential covering learns one rule after another from labelled documents: a
rule is a conjunction of thresholds, grown condition by condition for the best
information gain on two thirds of the rows and pruned back on the rest. Rows
that a rule covers are set aside before the next is grown. The list becomes one
Spark conditional expression that people can read and change.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
#: Labelled documents that the rules are learned from, chosen by hash.
SAMPLE_ROWS = 20_000
#: Thresholds tried for each statistic: halfway between its quantiles at equal steps.
CUTS = 64
MAX_CONDITIONS = 4
MAX_RULES = 12
#: Share of truly bad rows among those a rule covers on the pruning rows.
LEAST_PRECISION = 0.8

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
    "n_distinct_words",
)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a run of three which occurs more than once."""
    runs = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(runs)) == len(runs):
        return 0
    times, covered, upto = Counter(runs), 0, 0
    for i, run in enumerate(runs):
        if times[run] > 1:
            covered += i + 3 - max(i, upto)
            upto = i + 3
    return covered


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of COUNTS for one text; all zero for null.

    Words end at ASCII white space. A repeated line has a word and equals an
    earlier line. Capitals are A to Z, marks are ``!`` and ``?``.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (
        len(words),
        len(text) - sum(map(text.count, BLANKS)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(data) - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")),
        text.count("!") + text.count("?"),
        len(set(words)),
    )


@F.pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in COUNTS]))
def _counts(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def with_counts(documents: DataFrame, name: str = "text_counts") -> DataFrame:
    """Add a struct of the text's counts; each text is read once."""
    return documents.withColumn(name, _counts.asNondeterministic()("text"))


def features(counts: str) -> dict[str, Column]:
    """Statistics that rules may use, from the struct column ``counts``."""
    c = {name: F.col(f"{counts}.{name}") for name in COUNTS}
    words, chars = F.greatest(c["n_words"], F.lit(1)), F.greatest(c["word_chars"], F.lit(1))
    return {
        "words": c["n_words"].cast("double"),
        "word_length": c["word_chars"] / words,
        "symbols_per_word": c["n_symbols"] / words,
        "repeated_lines": c["n_dup_lines"].cast("double"),
        "repeated_words_share": c["n_repeat_words"] / words,
        "capitals_share": c["n_capitals"] / chars,
        "marks_per_word": c["n_marks"] / words,
        "distinct_words_share": c["n_distinct_words"] / words,
    }


@dataclass(frozen=True)
class Condition:
    """``statistic`` is above (or, if not, at most at) ``threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, table: dict[str, np.ndarray]) -> np.ndarray:
        return (table[self.statistic] > self.threshold) == self.above

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, table: dict[str, np.ndarray], rows: int) -> np.ndarray:
    out = np.ones(rows, bool)
    for condition in rule:
        out &= condition.holds(table)
    return out


def _grown(table: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition of the highest information gain until only bad rows are covered."""
    rule, now = (), np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (now & ~bad).any():
        before, best, gain = np.log2(max((now & bad).sum(), 0.5) / now.sum()), None, 1e-9
        for name, values in table.items():
            steps = np.unique(np.quantile(values[now], np.linspace(0, 1, CUTS + 1)))
            for threshold in (steps[:-1] + steps[1:]) / 2:
                for above in (True, False):
                    condition = Condition(name, above, float(threshold))
                    kept = now & condition.holds(table)
                    hits = (kept & bad).sum()
                    if hits and (value := hits * (np.log2(hits / kept.sum()) - before)) > gain:
                        best, gain = condition, value
        if best is None:
            break
        rule += (best,)
        now &= best.holds(table)
    return rule


def learn_rules(table: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Ordered rules for the ``bad`` rows of a table of statistics.

    Every third row is kept for pruning. A rule is cut back to the length with
    the best ratio of bad to good rows there; learning stops at the first rule
    that is too imprecise. Without good and bad rows there are no rules.
    """
    prune = np.arange(len(bad)) % 3 == 2
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    while len(rules) < MAX_RULES and (left & bad & ~prune).any() and (~bad).any():
        grow, test = left & ~prune, left & prune
        rule = _grown({k: v[grow] for k, v in table.items()}, bad[grow])

        def worth(size: int, rule: Rule = rule, test: np.ndarray = test) -> float:
            hit = covers(rule[:size], table, len(bad)) & test
            return ((hit & bad).sum() - (hit & ~bad).sum()) / max(1, hit.sum())

        if not rule:
            break
        rule = rule[: max(range(1, len(rule) + 1), key=lambda size: (worth(size), -size))]
        if worth(len(rule)) < 2 * LEAST_PRECISION - 1:
            break
        rules.append(rule)
        left &= ~covers(rule, table, len(bad))
    return rules


def rejected(rules: list[Rule], counts: str) -> Column:
    """The decision list as one conditional expression; true where a rule holds."""
    statistics = features(counts)
    out = None
    for rule in rules:
        holds = F.lit(True)
        for c in rule:
            value = statistics[c.statistic]
            holds &= (value > c.threshold) if c.above else (value <= c.threshold)
        out = F.when(holds, True) if out is None else out.when(holds, True)
    return F.lit(False) if out is None else out.otherwise(False)


def learned_from(documents: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Rules learned from the documents whose label ``quality`` is 0 against 1.

    Takes at most ``sample_rows`` labelled ids, chosen by hash. Labels with a
    null and ids without a document don't count.
    """
    chosen = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").alias("label_quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample_rows)
    )
    # At most sample_rows pairs of numbers are broadcast.
    labelled = with_counts(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
    columns = [v.alias(k) for k, v in features("text_counts").items()]
    rows = labelled.select("doc_id", "label_quality", *columns).toPandas().sort_values("doc_id")
    table = {k: rows[k].to_numpy(float) for k in features("text_counts")}
    return learn_rules(table, rows["label_quality"].to_numpy() == 0)


def judged(documents: DataFrame, rules: list[Rule], least_words: int = 50) -> DataFrame:
    """Add ``text_counts``, ``base_failed`` and ``kept`` to every document.

    A text fails the base check with fewer than ``least_words`` words or if over
    half of its words lie in repeated runs of three. It is kept if it passes
    and no rule rejects it. A null text counts as empty, so it fails.
    """
    counted = with_counts(documents)
    words, repeated = F.col("text_counts.n_words"), F.col("text_counts.n_repeat_words")
    failed = (words < least_words) | (100 * repeated > 50 * words)
    return counted.withColumn("base_failed", failed).withColumn(
        "kept", ~failed & ~rejected(rules, "text_counts")
    )
