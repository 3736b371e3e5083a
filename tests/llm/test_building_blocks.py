"""Tests for the shared column expressions, sampling, boosted trees and calibration."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from pagepulse.llm.expressions import prefix_scan
from pagepulse.llm.trees import BoostedTrees, Calibration, bounded_sample
from tests.support.rows import make_df, collect_tuples


def test_prefix_scan_computes_cumulative_sum_and_max(spark):
    rng = Random(1)
    arrays = [
        [rng.randrange(99) for _ in range(length)] for length in [*range(20), 64, 65]
    ]
    values = F.col("values")
    df = make_df(spark, [(array,) for array in arrays], "values array<int>")
    actual = collect_tuples(
        df.select(
            values, prefix_scan(values).alias("sums"), prefix_scan(values, F.greatest)
        )
    )
    assert actual == sorted(
        (array, list(accumulate(array)), list(accumulate(array, max)))
        for array in arrays
    )


def test_sample_is_bounded_deterministic_and_uniform(spark):
    first, second = (
        collect_tuples(bounded_sample(spark.range(0, 50_000, 1, partitions), 200))
        for partitions in (2, 7)
    )
    assert (
        first == second
        and len(first) == 200
        and 70 < sum(row_id < 25_000 for (row_id,) in first) < 130
    )
    assert bounded_sample(spark.range(200), 200).count() == 200


def test_sql_tree_probabilities_match_mllib(spark):
    rng = Random(2)
    points = [[rng.gauss(0, 1e-6), rng.gauss(0, 1e9)] for _ in range(200)]
    rows = [(point, int((point[0] > 0) != (point[1] > 1e8))) for point in points]
    examples = make_df(spark, rows, "features array<double>, label int").withColumn(
        "vector", array_to_vector("features")
    )
    model = GBTClassifier(featuresCol="vector", maxIter=3, maxDepth=3).fit(examples)
    difference = vector_to_array("probability")[1] - BoostedTrees.of(model).probability(
        "features"
    )
    assert model.transform(examples).agg(F.max(F.abs(difference))).first()[0] < 1e-12


def test_calibration_pools_adjacent_violators_and_interpolates(spark):
    examples = [(0.2, 0), (0.4, 1), (0.5, 0), (0.6, 0), (0.6, 0), (0.8, 1)]
    calibration = Calibration.fit(
        make_df(spark, examples, "probability double, label int"), prior_steps=1
    )
    actual = (
        spark.range(1)
        .select(
            *[
                calibration.apply(F.lit(raw_score))
                for raw_score in (0.0, 0.3, 0.5, 0.7, 1.0)
            ]
        )
        .first()
    )
    assert list(actual) == pytest.approx([0, 0.125, 0.25, 0.625, 1])


def test_single_outlier_does_not_flip_calibrated_prediction(spark):
    calibration = Calibration.fit(
        make_df(spark, [(0.1, 1)], "probability double, label int")
    )
    assert spark.range(1).select(calibration.apply(F.lit(0.3))).first()[0] < 0.5


def test_tree_training_is_independent_of_partitioning(spark):
    features = F.array(F.sin("id"), F.cos(F.col("id") * 7))
    examples = spark.range(20_000).select(
        features.alias("features"), (features[0] > 0.3).cast("int").alias("label")
    )
    first, second = (
        BoostedTrees.fit(examples.repartition(partitions), rounds=2, depth=2)
        for partitions in (2, 5)
    )
    assert first == second
