"""Text quality by a sparse rule ensemble.

Small trees over text statistics propose rules: each path from a root is a conjunction of limits.
A lasso logistic regression keeps the few that matter, and these become one column expression.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREES, DEPTH = 30, 4
#: Strength of the lasso.
PENALTY = 5e-4

_STEP = re.compile(r"(If|Else) \(feature (\d+) (<=|>) ([-+.\deE]+)\)")


def statistics(text: Column) -> dict[str, Column]:
    """Figures of a text's form. None depends on its language; all are 0 for a null or empty text."""
    text = F.coalesce(text, F.lit(""))
    words = F.greatest(F.regexp_count(text, F.lit(r"\S+")), F.lit(1))
    chars = F.greatest(F.length(text), F.lit(1))
    lines = F.split(text, "\n")

    def share(of: str, total: Column) -> Column:
        return (F.length(text) - F.length(F.translate(text, of, ""))) / total

    return {
        "n_words": words.cast("double"),
        "word_length": F.length(text) / words,
        "upper": share("ABCDEFGHIJKLMNOPQRSTUVWXYZ", chars),
        "digits": share("0123456789", chars),
        "exclaimed": share("!?", words),
        "bars": share("|", words),
        "symbols": share("#$%&*+<=>@[]^_{}~\\", words),
        "stops": share(".,;:", words),
        "doubled": F.regexp_count(text, F.lit(r"(?<!\S)(\S+)\s+\1(?!\S)")) / words,
        "distinct_words": F.size(F.array_distinct(F.split(text, r"\s+"))) / words,
        "distinct_lines": F.size(F.array_distinct(lines)) / F.size(lines),
        "line_words": words / F.size(lines),
    }


def tree_rules(model: RandomForestClassificationModel, names: list[str]) -> list[str]:
    """Every path of every tree, as an SQL condition over the named statistics."""
    rules: set[str] = set()
    for tree in model.trees:
        path: list[str] = []
        for line in tree.toDebugString.splitlines():
            if step := _STEP.search(line):
                depth = (len(line) - len(line.lstrip()) - 2)
                path = path[:depth] + [f"{names[int(step[2])]} {step[3]} {float(step[4])!r}D"]
                rules.add(" and ".join(sorted(set(path))))
    return sorted(rules)


def fit_quality(figures: DataFrame, names: list[str], label_col: str = "label") -> Column:
    """A column expression over the named statistics for the probability of label 1.

    Rows with another label than 0 or 1, or none, teach nothing. With one label only, or without
    rows, the score is the smoothed share of label 1 for every text.
    """
    rows = figures.where(F.col(label_col).isin(0, 1)).select(*names, F.col(label_col).cast("double").alias("label"))
    # Training passes over these few numbers many times; one partition a core keeps each pass short.
    rows = rows.coalesce(figures.sparkSession.sparkContext.defaultParallelism).checkpoint()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return F.lit((counts.get(1.0, 0) + 1) / (sum(counts.values()) + 2))
    data = VectorAssembler(inputCols=names, outputCol="features").transform(rows)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, subsamplingRate=0.7, featureSubsetStrategy="onethird", seed=1)
    rules = tree_rules(forest.fit(data), names)
    if not rules:
        return F.lit((counts[1.0] + 1) / (sum(counts.values()) + 2))
    fired = rows.select("label", *(F.expr(rule).cast("double").alias(f"rule_{k}") for k, rule in enumerate(rules)))
    data = VectorAssembler(inputCols=fired.columns[1:], outputCol="features").transform(fired).select("label", "features")
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60).fit(data)
    total = F.lit(float(lasso.intercept))
    for rule, weight in zip(rules, lasso.coefficients.toArray().tolist(), strict=True):
        if weight:
            total += F.when(F.expr(rule), weight).otherwise(0.0)
    return 1 / (1 + F.exp(-total))
