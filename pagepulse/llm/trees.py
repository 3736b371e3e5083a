"""Gradient-boosted trees and isotonic calibration: fitted by MLlib on a bounded sample, applied as plain SQL.

A fitted model is a few kilobytes of plain data. Scoring needs no shuffle, no vectors and no Python.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagepulse.llm.expressions import nested_literal, let
from pagepulse.sources.workspace import cached

# A bounded sample is prepared fastest in a few tasks, however many the cluster has.
TRAINING_TASKS = 4


def bounded_sample(rows: DataFrame, most_rows: int) -> DataFrame:
    """A repeatable sample of at most ``most_rows`` distinct narrow rows; all of them, if they are no more."""
    draw = F.shiftrightunsigned(F.xxhash64(*rows.columns), 11) / 2.0**53
    # Thinning first keeps what all tasks together shuffle near the size of the sample.
    distinct_rows = rows.agg(F.approx_count_distinct(draw)).first()[0]
    share = (1.5 * most_rows + 100) / max(distinct_rows, 1)
    return rows.filter(draw < share).distinct().orderBy(draw).limit(most_rows)


@dataclass(frozen=True)
class Split:
    """An inner node. Rows whose feature is at most the threshold go to ``low``. A leaf is its value."""

    feature: int
    threshold: float
    low: "Split | float"
    high: "Split | float"


@dataclass(frozen=True)
class BoostedTrees:
    """Trees whose leaves add up to the log odds of label 1."""

    trees: tuple[Split | float, ...]

    @classmethod
    def fit(
        cls, examples: DataFrame, rounds: int, depth: int, least_leaf_rows: int = 1
    ) -> "BoostedTrees":
        """Fit a bounded set of ``features`` (array of doubles) and ``label`` (0 or 1).

        Examples of a single label give a model that always predicts it. No examples count as label 0.
        """
        # MLlib's thresholds depend on how rows are ordered and partitioned, so the bounded sample gets one order.
        ordered = (
            examples.select("features", "label")
            .repartition(1)
            .sortWithinPartitions("features", "label")
        )
        with cached(
            ordered.withColumn("features", array_to_vector("features"))
        ) as training:
            least, greatest = training.agg(F.min("label"), F.max("label")).first()
            if least == greatest:
                return cls((5.0 if greatest else -5.0,))
            booster = GBTClassifier(
                maxIter=rounds, maxDepth=depth, stepSize=0.3, maxBins=128, seed=1
            )
            return cls.of(booster.setMinInstancesPerNode(least_leaf_rows).fit(training))

    @classmethod
    def of(cls, model: GBTClassificationModel) -> "BoostedTrees":
        """The trees of a fitted model, whose margin is half the log odds."""
        weighted = zip(model.trees, model.treeWeights)
        return cls(
            tuple(
                _parse_subtree(iter(tree.toDebugString.splitlines()[1:]), 2 * weight)
                for tree, weight in weighted
            )
        )

    def probability(self, features: str) -> Column:
        """The probability of label 1, given the name of a column of feature arrays."""
        log_odds = " + ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return F.expr(f"1 / (1 + exp(-({log_odds})))")


def _parse_subtree(lines: Iterator[str], weight: float) -> Split | float:
    """The subtree that begins at the next line of MLlib's description of a tree."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return weight * float(line.removeprefix("Predict:"))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = _parse_subtree(lines, weight)
    next(lines)
    return Split(int(feature), float(threshold), low, _parse_subtree(lines, weight))


def _tree_to_sql(node: Split | float, features: str) -> str:
    if not isinstance(node, Split):
        return f"{node!r}D"
    test = f"`{features}`[{node.feature}] <= {node.threshold!r}D"
    return f"if({test}, {_tree_to_sql(node.low, features)}, {_tree_to_sql(node.high, features)})"


@dataclass(frozen=True)
class Calibration:
    """A rising, piecewise linear map from a model's probabilities to the frequencies that were observed."""

    knots: tuple[tuple[float, float], ...]

    @classmethod
    def fit(cls, examples: DataFrame, prior_steps: int = 10) -> "Calibration":
        """Fit the ``probability`` and ``label`` of rows that the model has not seen.

        Evenly spaced points of the identity are added, so that a few examples cannot bend the map far.
        """
        step = F.col("id") / prior_steps
        identity = examples.sparkSession.range(prior_steps + 1, numPartitions=1).select(
            step, step
        )
        points = examples.select("probability", F.col("label").cast("double")).union(
            identity
        )
        model = IsotonicRegression(featuresCol="probability").fit(
            points.coalesce(TRAINING_TASKS)
        )
        return cls(
            tuple(
                zip(
                    model.boundaries.toArray().tolist(),
                    model.predictions.toArray().tolist(),
                )
            )
        )

    def apply(self, probability: Column) -> Column:
        pieces = [
            {"start": x0, "end": x1, "low": y0, "rise": y1 - y0}
            for (x0, y0), (x1, y1) in zip(self.knots, self.knots[1:])
        ]
        table = nested_literal(
            pieces, "array<struct<start:double,end:double,low:double,rise:double>>"
        )
        return let(
            F.filter(table, lambda piece: probability <= piece.end)[0],
            lambda piece: piece.low
            + piece.rise * ((probability - piece.start) / (piece.end - piece.start)),
        )
