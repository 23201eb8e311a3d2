"""Score text quality with a sparse ensemble of interpretable rules (based on RuleFit; Friedman and Popescu, 2008).

Shallow trees are trained on statistics of labelled texts, and the decision path to each node becomes a candidate rule.
L1-regularised logistic regression selects a small subset. The model is a single column expression over the statistics.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.sql import all_of, literal, quoted
from tableferry.llm.corpus import column, checkpoint_step, checkpoint_with_metrics
from tableferry.llm.text_statistics import TextStatistics, text_statistics

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A comparison of a statistic against a threshold, using ``<=`` or ``>``."""

    statistic: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log-odds of good quality are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics_column: str) -> Column:
        """Build a native Spark expression for the probability of good quality from a :func:`text_statistics` column."""
        terms = [
            f"if({_rule_predicate(rule, statistics_column)}, {literal(w)}, 0)"
            for rule, w in self.weights.items()
        ]
        return F.expr(
            f"1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])})))"
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_rows`` caps the labelled sample, selected by id hash; ``penalty`` is the L1 strength."""

    max_rows: int = 20_000
    trees: int = 16
    depth: int = 3
    penalty: float = 1e-3
    seed: int = 0


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents labelled 0 or 1 in ``labels``. Other labels and null ids are ignored.

    Rows are deduplicated by id, label and text. If either class is missing, the model has no rules and scores every
    text with the smoothed positive rate.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    valid_labels = valid_labels.filter("id IS NOT NULL AND label IN (0, 1)").distinct()
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    id_hash = F.xxhash64("id", F.lit(config.seed))
    sampled_labels = _sample_by_lowest_hash(
        valid_labels.join(texts.select("id").distinct(), "id", "semi"),
        id_hash,
        config.max_rows,
    )
    stats_df = texts.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", text_statistics(F.col("text")).alias("stats")
    )
    # A single sorted file makes training deterministic regardless of how the corpus is partitioned.
    sorted_df = (
        checkpoint_step(stats_df, "statistics")
        .distinct()
        .orderBy(id_hash, "label", "stats")
        .limit(config.max_rows)
    )
    sample, metrics = checkpoint_with_metrics(
        sorted_df, "sample", ones="count_if(label = 1)", zeros="count_if(label = 0)"
    )
    sample = sample.coalesce(1)

    rules = (
        _generate_candidate_rules(sample, config)
        if metrics["ones"] and metrics["zeros"]
        else []
    )
    if not rules:
        return RuleEnsemble(
            math.log((metrics["ones"] + 1) / (metrics["zeros"] + 1)), {}
        )
    features_df = _assemble_features(
        sample, [f"double({_rule_predicate(rule, 'stats')})" for rule in rules]
    )
    lasso = LogisticRegression(
        elasticNetParam=1, regParam=config.penalty, standardization=False
    ).fit(features_df)
    weights = {
        rule: weight
        for rule, weight in zip(rules, lasso.coefficients.toArray().tolist())
        if weight
    }
    return RuleEnsemble(lasso.intercept, weights)


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    *,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1 for each row's full text, replacing any existing ``score_column``.

    Null text is scored as empty text, and identical texts get identical scores. Empty input returns no rows.
    """
    stats_df = docs.withColumn(score_column, text_statistics(column(text_column)))
    return stats_df.withColumn(score_column, model.score(score_column))


def parse_tree_paths(debug_string: str) -> Iterator[Rule]:
    """Yield the decision path to each node in a Spark tree's debug string, dropping redundant conditions."""
    path: list[tuple[int, Condition]] = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = [step for step in path if step[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    TextStatistics._fields[int(feature)], comparison, float(threshold)
                ),
            )
        )
        yield tuple(
            sorted({condition[:2]: condition for _, condition in path}.values())
        )


def _sample_by_lowest_hash(
    labelled_df: DataFrame, row_hash: Column, sample_size: int
) -> DataFrame:
    """Return the ``sample_size`` rows with the lowest hashes.

    A limit alone would send that many rows from every partition to one task. Hashes are uniformly distributed, so a
    filter before the shuffle can reduce the input to about twice the sample size.
    """
    labelled_df, metrics = checkpoint_with_metrics(
        labelled_df, "labelled", rows="count(*)"
    )
    fraction = (2 * sample_size + 100) / max(metrics["rows"], 1)
    return (
        labelled_df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, "label")
        .limit(sample_size)
    )


def _generate_candidate_rules(sample: DataFrame, config: TrainingConfig) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=config.trees, maxDepth=config.depth, maxBins=128, seed=config.seed
    )
    trees = forest.fit(
        _assemble_features(sample, [f"stats.{name}" for name in TextStatistics._fields])
    ).trees
    return sorted(
        {rule for tree in trees for rule in parse_tree_paths(tree.toDebugString)}
    )


def _assemble_features(sample: DataFrame, expressions: list[str]) -> DataFrame:
    return sample.select(
        "label",
        array_to_vector(F.expr(f"array({', '.join(expressions)})")).alias("features"),
    )


def _rule_predicate(rule: Rule, statistics_column: str) -> str:
    return all_of(
        f"{quoted(statistics_column)}.{name} {op} {literal(threshold)}"
        for name, op, threshold in rule
    )
