"""A fraud classifier trained on earlier labelled transactions and scored on later ones.

Lines are the current versions of transactions with a card and a valid time.  Features use the
line itself and earlier lines of the same card only: amount, hour and night flag, weekday,
merchant category, cardholder age and gender, city size, the distance from home to the
merchant, and the card's count and amount of transactions in the preceding 24 hours (see
``card_velocity_features``).  The model is a random forest from Spark MLlib, trained with a
fixed seed so that a rerun gives the same model and the same scores.

The trained pipeline is saved with its test metrics next to it; scoring loads it back.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudstar.functions.calendar import parse_ymd
from fraudstar.functions.geo import haversine_km
from fraudstar.functions.text import text_key
from fraudstar.plans.risk import current_lines, with_card_window
from fraudstar.sources.storage import work_dir

# Transactions before this time train the model; the rest test it.
TEST_FROM = "2020-04-01 00:00:00"

NUMERIC_FEATURES = [
    "amount", "hour", "is_night", "weekday", "age", "is_male", "city_pop", "distance_km",
    "prior_24h_count", "prior_24h_amount", "amount_vs_prior",
]


def feature_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per current transaction: trans_num, txn_time, label and raw features."""
    extra = ["category", "gender", "dob", "city_pop", "lat", "lng", "merch_lat", "merch_lng"]
    counted = with_card_window(current_lines(spark, root, extra))
    amount = F.coalesce(F.col("amt").cast("double"), F.lit(0.0))
    prior_n = (F.col("__n") - 1).cast("double")
    prior_amt = F.coalesce(F.col("__amt").cast("double") - amount, F.lit(0.0))
    birth = parse_ymd("dob")
    return counted.select(
        "trans_num",
        "txn_time",
        F.col("is_fraud").cast("double").alias("label"),
        amount.alias("amount"),
        F.hour("txn_time").cast("double").alias("hour"),
        (F.hour("txn_time") >= 22).cast("double").alias("is_night"),
        F.dayofweek("txn_time").cast("double").alias("weekday"),
        F.coalesce(F.floor(F.datediff(F.to_date("txn_time"), birth) / 365.25), F.lit(-1)).cast("double").alias("age"),
        F.coalesce((F.upper(F.trim("gender")) == "M").cast("double"), F.lit(0.5)).alias("is_male"),
        F.coalesce(F.col("city_pop").cast("double"), F.lit(-1.0)).alias("city_pop"),
        F.coalesce(haversine_km(F.col("lat"), F.col("lng"), F.col("merch_lat"), F.col("merch_lng")), F.lit(-1.0))
        .alias("distance_km"),
        prior_n.alias("prior_24h_count"),
        prior_amt.alias("prior_24h_amount"),
        (amount / (prior_amt / F.greatest(prior_n, F.lit(1.0)) + 1.0)).alias("amount_vs_prior"),
        F.coalesce(F.lower(F.trim(text_key("category").cast("string"))), F.lit("unknown")).alias("category"),
    )


def kept_feature_lines(spark: SparkSession, root: str) -> DataFrame:
    """``feature_lines``, written once: training passes over its lines many times."""
    path = work_dir(spark, "fraud_features")
    feature_lines(spark, root).write.parquet(path)
    return spark.read.parquet(path)


def _split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    cut = F.lit(TEST_FROM).cast("timestamp_ntz")
    return lines.where(F.col("txn_time") < cut), lines.where(F.col("txn_time") >= cut)


def classifier() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="category_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC_FEATURES, "category_idx"], outputCol="features"),
        RandomForestClassifier(
            labelCol="label", featuresCol="features", numTrees=120, maxDepth=8, seed=42,
            subsamplingRate=0.8, featureSubsetStrategy="sqrt", maxBins=64,
        ),
    ])


# Buckets of the score range [0, 1] used to count lower-scored negatives in parallel.
AUC_BUCKETS = 1024


def auc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``score`` (in [0, 1]) against ``label``, ties counting half.

    The Mann-Whitney form: every positive earns one for each negative scored lower and a half
    for each scored equal.  Lines are counted per distinct score; the negatives below each score
    come from a running sum within score buckets plus the total of the lower buckets (at most
    ``AUC_BUCKETS`` rows), so no task ever holds more than one bucket's scores.
    """
    per_score = scored.groupBy("score").agg(
        F.sum("label").alias("pos"), F.sum(1.0 - F.col("label")).alias("neg")
    ).withColumn("bucket", F.least(F.floor(F.col("score") * AUC_BUCKETS), F.lit(AUC_BUCKETS - 1)))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_score.groupBy("bucket").agg(F.sum("neg").alias("bucket_neg")).select(
        "bucket", F.coalesce(F.sum("bucket_neg").over(before), F.lit(0.0)).alias("offset")
    )
    lower = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(F.broadcast(offsets), "bucket").withColumn(
        "neg_below", F.col("offset") + F.coalesce(F.sum("neg").over(lower), F.lit(0.0))
    )
    totals = ranked.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + 0.5 * F.col("neg"))).alias("wins"),
        F.sum("pos").alias("p"),
        F.sum("neg").alias("n"),
    ).first()
    if not totals["p"] or not totals["n"]:
        return None
    return float(totals["wins"] / (totals["p"] * totals["n"]))


def _scores(model: PipelineModel, lines: DataFrame) -> DataFrame:
    return model.transform(lines).select(
        "trans_num", "label", vector_to_array("probability")[1].alias("score")
    )


def train(spark: SparkSession, lines: DataFrame, model_path: str) -> DataFrame:
    """Train on the feature ``lines`` before the cut, save the model and its metrics; return the metrics."""
    training, test = _split(lines)
    classifier().fit(training).write().overwrite().save(f"{model_path}/model")
    # Score with the saved model: a freshly fitted forest keeps a training summary that refers
    # back to the session, which cannot be shipped to tasks once the session holds observations.
    scored = _scores(PipelineModel.load(f"{model_path}/model"), test)
    counts = test.agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("f")).first()
    n_train = training.count()
    fraud_share = (counts["f"] or 0.0) / counts["n"] if counts["n"] else None
    metrics = [
        ("train_lines", float(n_train)),
        ("test_lines", float(counts["n"])),
        ("fraud_share_test", fraud_share),
        ("auc_roc", auc(scored)),
    ]
    frame = spark.createDataFrame(metrics, "metric string, value double")
    frame.coalesce(1).write.mode("overwrite").parquet(f"{model_path}/metrics")
    return spark.read.parquet(f"{model_path}/metrics")


def fraud_classifier_train(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Trains the classifier (saved under ``model_path``) and returns its test metrics."""
    return train(spark, kept_feature_lines(spark, root), model_path or work_dir(spark, "fraud_model"))


def score_lines(lines: DataFrame, model_path: str) -> DataFrame:
    """Fraud probability of every test line among the feature ``lines`` under the model saved at ``model_path``."""
    _, test = _split(lines)
    return _scores(PipelineModel.load(f"{model_path}/model"), test).select("trans_num", F.col("score").alias("fraud_score"))


def score(spark: SparkSession, root: str, model_path: str) -> DataFrame:
    """Fraud probability of every test line under ``root``."""
    return score_lines(feature_lines(spark, root), model_path)


def fraud_classifier_score(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Scores the test lines; trains a model first when no saved one is given."""
    if model_path is not None:
        return score(spark, root, model_path)
    model_path, lines = work_dir(spark, "fraud_model"), kept_feature_lines(spark, root)
    train(spark, lines, model_path)
    return score_lines(lines, model_path)
