"""The fraud classifier: exact AUC, saved model, repeatable scores."""

import random

import pytest

from fraudstar.plans import model


def test_auc_counts_ties_half_against_brute_force(spark):
    rng = random.Random(7)
    data = [(rng.choice([0.1, 0.2, 0.5, 0.5, 0.9, 0.999, 1.0, 0.0]), float(rng.random() < 0.3)) for _ in range(400)]
    df = spark.createDataFrame(data, "score double, label double")
    pos = [s for s, y in data if y == 1.0]
    neg = [s for s, y in data if y == 0.0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert abs(model.auc(df) - wins / (len(pos) * len(neg))) < 1e-12


def test_train_saves_model_and_scores_repeat(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.01"
    metrics = dict(model.fraud_classifier_train(spark, root, tmp_root).collect())
    assert set(metrics) == {"train_lines", "test_lines", "fraud_share_test", "auc_roc"}
    assert metrics["train_lines"] > 0 and metrics["test_lines"] > 0
    first = dict(model.score(spark, root, tmp_root).collect())
    second = dict(model.score(spark, root, tmp_root).collect())
    assert first == second
    assert len(first) == metrics["test_lines"]
    assert all(0.0 <= v <= 1.0 for v in first.values())


def test_training_works_in_a_session_that_has_observed_metrics(spark, data_dir, tmp_root):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    metrics = dict(model.fraud_classifier_train(spark, f"{data_dir}/sf0.01", tmp_root).collect())
    assert metrics["test_lines"] > 0
