"""Quality classifier made of a few readable rules over text statistics.

Shallow trees propose conjunctive rules, one for each path from a root; a
lasso-penalised logistic model keeps the useful ones and weighs them.  The
fitted rules become one Spark column, so scoring is plain column arithmetic.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.common import labelled_sample, stored

Condition = tuple[str, str, float]


#: Words over which repetition is measured.
WINDOW = 200


def _distinct_share(words: Column) -> Column:
    """Mean share of distinct words in windows of the whole text, which does not fall as the text grows."""

    def distinct(w: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(w), F.lit(WINDOW))
        return F.aggregate(starts, F.lit(0), lambda n, at: n + F.size(F.array_distinct(F.slice(w, at, F.lit(WINDOW)))))

    # As the element of an array the words are split once, not once for each window.
    return F.get(F.transform(F.array(words), lambda w: distinct(w) / F.size(w)), 0)


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics that hardly depend on language; all are finite, also for NULL or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.split(text, " ")
    n_words, chars = F.size(words), F.greatest(F.length(text), F.lit(1))
    return {
        "n_words": n_words.cast("double"),
        "distinct_words": _distinct_share(words),
        "word_chars": chars / n_words,
        "symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>{}=~^\\]+")) / n_words,
        "capitals": F.regexp_count(text, F.lit("[A-Z]")) / chars,
        "exclamations": F.regexp_count(text, F.lit("!+")) / n_words,
        "sentence_ends": F.regexp_count(text, F.lit("[.?](?= |\n|$)")) / n_words,
        "digits": F.regexp_count(text, F.lit("[0-9]")) / chars,
    }


def tree_rules(description: str, names: list[str]) -> set[tuple[Condition, ...]]:
    """The conjunctions on all paths of the trees that Spark's ``toDebugString`` prints."""
    rules, path = set(), []
    for line in description.splitlines():
        if m := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(m[1])
            path = [(d, c) for d, c in path if d < depth] + [(depth, (names[int(m[2])], m[3], float(m[4])))]
            rules.add(tuple(sorted(c for _, c in path)))
        elif re.match(r" *Tree ", line):
            path = []
    return rules


@dataclass(frozen=True)
class RuleEnsemble:
    """Weighted rules and a constant, on the logistic scale."""

    rules: tuple[tuple[float, tuple[Condition, ...]], ...]
    bias: float

    def score(self) -> Column:
        """Probability of the positive class, from the columns of :func:`text_statistics`."""
        terms = [F.when(holds(rule), F.lit(weight)).otherwise(F.lit(0.0)) for weight, rule in self.rules]
        return 1 / (1 + F.exp(-reduce(Column.__add__, terms, F.lit(self.bias))))


#: The model of an empty frame, which says nothing about any text.
UNTAUGHT = RuleEnsemble((), 0.0)


def holds(rule: tuple[Condition, ...]) -> Column:
    """Whether all conditions of a rule are met."""
    return reduce(Column.__and__, [F.col(c) <= v if op == "<=" else F.col(c) > v for c, op, v in rule])


def fit_rules(known: DataFrame, names: list[str], trees: int = 12, depth: int = 3, lasso: float = 0.001) -> RuleEnsemble:
    """Fit on a bounded frame with the columns ``names`` and a 0/1 ``label``.

    Without both labels the model is a constant: the share of positives, or one
    half for an empty frame.
    """
    n, positive = known.agg(F.count("label"), F.sum("label")).first()
    if not n:
        return UNTAUGHT
    if positive in (0, n):
        return RuleEnsemble((), 3.0 if positive else -3.0)
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(known)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, labelCol="label", minInstancesPerNode=5)
    found = sorted(tree_rules(forest.fit(vectors).toDebugString, names))
    met = known.select("label", *[holds(rule).cast("double").alias(f"rule_{i}") for i, rule in enumerate(found)])
    met = VectorAssembler(inputCols=met.columns[1:], outputCol="features").transform(met)
    lasso_fit = LogisticRegression(elasticNetParam=1.0, regParam=lasso, maxIter=60, standardization=False).fit(met)
    weighed = [(float(w), rule) for w, rule in zip(lasso_fit.coefficients.toArray(), found) if w]
    return RuleEnsemble(tuple(weighed), float(lasso_fit.intercept))


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000, **settings) -> RuleEnsemble:
    """Fit on the whole texts of about ``sample`` labelled documents (``doc_id, quality``)."""
    chosen = labelled_sample(labels, "quality", sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    statistics = text_statistics(F.col("text"))
    known = stored(docs.sparkSession, known.select("label", *[c.alias(n) for n, c in statistics.items()]), "quality-sample")
    return fit_rules(known.coalesce(2), list(statistics), **settings)


def score_quality(docs: DataFrame, model: RuleEnsemble, threshold: float = 0.7) -> DataFrame:
    """All columns of ``docs`` with ``score`` and ``predicted``, which replace columns so named."""
    docs = docs.drop("score", "predicted")
    statistics = {f"_{n}": c for n, c in text_statistics(F.col("text")).items()}
    rules = tuple((w, tuple((f"_{c}", op, v) for c, op, v in rule)) for w, rule in model.rules)
    scored = docs.withColumns(statistics).withColumn("score", RuleEnsemble(rules, model.bias).score())
    return scored.select(*docs.columns, "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
