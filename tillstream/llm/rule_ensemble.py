"""A quality classifier built from a sparse set of weighted rules over text statistics.

Candidate rules are extracted from shallow trees, one per root-to-node path, and selected by lasso
(Friedman and Popescu, "Predictive Learning via Rule Ensembles", 2008). The model compiles to a
single column expression, so scoring is a scan with no Python UDFs and no shuffle.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.columns import logistic, once, unique_column_name
from tillstream.llm.text_statistics import text_statistics
from tillstream.llm.training import MAX_EXAMPLES, fit_lasso, sample_labelled_documents
from tillstream.storage.scratch import materialize

THRESHOLD = 0.7

# Matches a branch in a Spark tree's toDebugString. Its indentation is its depth plus two.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


@dataclass(frozen=True, order=True)
class Rule:
    """A conjunction of conditions, each ``(statistic, "<=" or ">", bound)``."""

    conditions: tuple[tuple[str, str, float], ...]

    @classmethod
    def of_path(cls, path: Sequence[tuple[str, str, float]]) -> "Rule":
        """Build a rule from a tree path, keeping each statistic's deepest (tightest) bounds."""
        tightest_bounds = {(statistic, op): bound for statistic, op, bound in path}
        return cls(
            tuple(sorted((*key, bound) for key, bound in tightest_bounds.items()))
        )

    def sql(self, stats_col: str) -> str:
        """Render the rule as a SQL predicate on the struct column ``stats_col``."""
        predicates = (f"{name} {op} {bound!r}D" for name, op, bound in self.conditions)
        return " AND ".join(f"`{stats_col}`.{predicate}" for predicate in predicates)

    def __str__(self) -> str:
        return " and ".join(
            f"{name} {op} {bound:.4g}" for name, op, bound in self.conditions
        )


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log odds of label 1 are the intercept plus the weights of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, stats_col: str) -> Column:
        """Return the probability of label 1, computed from the struct column ``stats_col``."""
        terms = (
            f"IF({rule.sql(stats_col)}, {w!r}D, 0D)" for rule, w in self.weights.items()
        )
        return logistic(F.expr(" + ".join([f"{self.intercept!r}D", *terms])))

    def main_objection(self, stats_col: str) -> Column:
        """Return the top matched negative or unmatched positive rule, ranked by absolute weight."""

        def build_rejection_reason(rule: Rule) -> Column:
            is_match = F.expr(rule.sql(stats_col))
            if self.weights[rule] < 0:
                return F.when(is_match, str(rule))
            return F.when(~is_match, f"not ({rule})")

        ranked_rules = sorted(self.weights, key=lambda rule: -abs(self.weights[rule]))
        return F.coalesce(
            *map(build_rejection_reason, ranked_rules), F.lit(None).cast("string")
        )


def fit_rule_ensemble(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    num_trees: int = 24,
    max_depth: int = 3,
    penalty: float = 1.0,
) -> RuleEnsemble:
    """Fit rules and their weights on at most ``max_examples`` labelled documents.

    A higher ``penalty`` selects fewer rules. Unless both classes are present, the model has no
    rules and always predicts the smoothed positive rate, or 0.5 if there are no labels.
    """
    sample = sample_labelled_documents(documents, labels, label_col, max_examples)
    examples = materialize(
        sample.select("doc_id", "label", text_statistics().alias("statistics"))
    )
    rules = sorted(set(_extract_tree_paths(examples, num_trees, max_depth)))
    rule_matches = F.expr(
        f"array({', '.join(rule.sql('statistics') for rule in rules)})"
    )
    features = examples.select(
        "label", rule_matches.cast("array<double>").alias("features")
    )
    intercept, weights = fit_lasso(features, len(rules), penalty)
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def score_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score >= threshold``) and ``objection``.

    ``objection`` is the rule that contributes most to a rejection, if any. Scoring uses only the
    text, without truncation; null is treated as empty text, whose statistics are 0. Every row is
    returned regardless of its id. Input columns with these three names are overwritten and all
    others pass through. Empty input returns no rows.
    """
    stats_col = unique_column_name(documents, "statistics")
    is_accepted = F.col("score") >= threshold
    return (
        documents.withColumn(stats_col, once(text_statistics()))
        .withColumn("score", model.probability(stats_col))
        .withColumn("predicted", is_accepted.cast("int"))
        .withColumn("objection", F.when(~is_accepted, model.main_objection(stats_col)))
        .drop(stats_col)
    )


def _extract_tree_paths(
    examples: DataFrame, num_trees: int, max_depth: int
) -> Iterator[Rule]:
    if examples.select("label").distinct().count() < 2:
        return
    feature_names = examples.schema["statistics"].dataType.names
    vector = array_to_vector(
        F.array(*(F.col("statistics")[name] for name in feature_names))
    )
    # The sample is bounded, so sort it in one partition to get the same trees on any cluster size.
    ordered = examples.coalesce(1).sortWithinPartitions("doc_id")
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=256, seed=0
    )
    for tree in forest.fit(ordered.select("label", vector.alias("features"))).trees:
        path: list[tuple[str, str, float]] = []
        for indent, feature_index, op, bound in _BRANCH_PATTERN.findall(
            tree.toDebugString
        ):
            path[len(indent) - 2 :] = [
                (feature_names[int(feature_index)], op, float(bound))
            ]
            yield Rule.of_path(path)
