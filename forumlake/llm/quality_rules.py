"""Quality rules learned as a decision list and applied as ordered Spark conditions.

Sequential covering: each rule grows as a conjunction of thresholds on part of the labelled
rows, is pruned on the rest, and takes the rows it covers out before the next rule is grown.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm.statistics import STATISTICS, with_statistics
from forumlake.session import new_workspace

#: Labelled rows, as a dozen numbers each, that rules are learned from at most.
FIT_SAMPLE = 50_000
MOST_RULES = 12
MOST_TERMS = 3
CUTS = 32
#: A rule must be right for this share of the rows it covers, and cover this many.
LEAST_PRECISION = 0.9
LEAST_ROWS = 5

#: Measures the rules may bound, as SQL over the statistics: rates, so that they fit texts of any length.
MEASURES = {
    "words": "n_words",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclaims_per_word": "n_exclaim / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "stops_per_word": "n_stops / greatest(n_words, 1)",
}


@dataclass(frozen=True)
class Term:
    measure: str
    above: bool
    cut: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        column = x[:, list(MEASURES).index(self.measure)]
        return column > self.cut if self.above else column <= self.cut

    def column(self) -> Column:
        return F.col(self.measure) > self.cut if self.above else F.col(self.measure) <= self.cut


Rule = tuple[Term, ...]


def _covers(rule: Rule, x: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(x), bool), *(t.holds(x) for t in rule)])


def _gain(before: np.ndarray, after: np.ndarray) -> float:
    """Bad rows kept, times the rise in the log of their share."""
    if not after[0]:
        return 0.0
    return after[0] * (np.log2(after[0] / after.sum()) - np.log2(before[0] / before.sum()))


def _grow(x: np.ndarray, bad: np.ndarray) -> Rule:
    rule: Rule = ()
    while len(rule) < MOST_TERMS and bad.any() and not bad.all():
        now, best = np.array([bad.sum(), (~bad).sum()]), (1e-9, None)
        for i, name in enumerate(MEASURES):
            values = np.unique(x[:, i])
            cuts = np.unique(np.quantile(values, np.linspace(0, 1, CUTS), method="lower"))[:-1]
            for cut in cuts:
                high = x[:, i] > cut
                for above, inside in ((True, high), (False, ~high)):
                    gain = _gain(now, np.array([(bad & inside).sum(), (~bad & inside).sum()]))
                    if gain > best[0]:
                        best = (gain, Term(name, above, float(cut)))
        if best[1] is None:
            break
        rule = (*rule, best[1])
        inside = best[1].holds(x)
        x, bad = x[inside], bad[inside]
    return rule


def _worth(rule: Rule, x: np.ndarray, bad: np.ndarray) -> float:
    inside = _covers(rule, x)
    return ((bad & inside).sum() - (~bad & inside).sum()) / max(1, inside.sum())


def learn_rules(x: np.ndarray, bad: np.ndarray) -> list[Rule]:
    """Rules whose rows are rejected, in order; none without both kinds of rows."""
    rules: list[Rule] = []
    while len(rules) < MOST_RULES and bad.any() and not bad.all():
        held = np.arange(len(x)) % 3 == 0
        rule = _grow(x[~held], bad[~held])
        shorter = [rule[:k] for k in range(1, len(rule) + 1)]
        if not shorter:
            break
        rule = max(shorter, key=lambda r: (_worth(r, x[held], bad[held]), -len(r)))
        inside = _covers(rule, x)
        if inside.sum() < LEAST_ROWS or bad[inside].mean() < LEAST_PRECISION:
            break
        rules.append(rule)
        x, bad = x[~inside], bad[~inside]
    return rules


def rejected_by(rules: list[Rule]) -> Column:
    """The number of the first rule that holds for a row of MEASURES, from 1; null if none does."""
    out = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        condition = F.lit(True)
        for term in rule:
            condition = condition & term.column()
        out = F.when(condition, F.lit(i)).otherwise(out)
    return out


def judge(docs: DataFrame, labels: DataFrame, least_words: int = 20, most_repeated_percent: int = 30) -> DataFrame:
    """Counts and verdict for every row of ``docs(doc_id, text)``.

    ``base_failed`` marks texts shorter than ``least_words`` or with more than
    ``most_repeated_percent`` of their words in windows that occur twice; ``rule`` is the number of
    the first learned rule that rejects the text; ``kept`` is true if neither does.  Rules are
    learned from ``labels(doc_id, label)``, label 1 for good texts; without labels of both kinds
    there are none.  Null texts have no words.  Repeated rows are judged alike, and no documents
    give no rows.
    """
    spark = docs.sparkSession
    folder = new_workspace(spark, "quality-rules")
    with_statistics(docs, ["doc_id"]).write.parquet(folder)
    stats = spark.read.parquet(folder).select(
        "doc_id", *(F.col("_stats")[i].alias(name) for i, name in enumerate(STATISTICS))
    )
    measured = stats.select("*", *(F.expr(e).cast("double").alias(name) for name, e in MEASURES.items()))
    sample = measured.join(labels, "doc_id").orderBy(F.xxhash64("doc_id"), *MEASURES).limit(FIT_SAMPLE)
    rows = sample.select("label", *MEASURES).toArrow().to_pandas()
    rules = learn_rules(rows[list(MEASURES)].to_numpy(np.float64), rows["label"].to_numpy() == 0)
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated_percent * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), rejected_by(rules).alias("rule"),
    ).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
