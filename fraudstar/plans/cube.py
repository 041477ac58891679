"""The dashboard cube: its measures for every combination of month, category, state and gender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudstar.functions.measures import loss, money
from fraudstar.functions.text import with_group_label
from fraudstar.sources.storage import TableSet, checkpoint_root, work_dir
from fraudstar.sources.tables import open_star

ATTRIBUTES = ["month", "category", "state", "gender"]


def dashboard_cube_build(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Measures per group and subtotal, written to ``target`` in place of the cube before it.

    ``level`` names the attributes that a row is for; the others are NULL.  Facts are first summed per
    customer and attribute values: customers are then counted exactly over these far fewer rows.
    """
    checkpoint_root(spark)
    star = open_star(spark, root)
    fraud_amount = F.when(F.col("is_fraud") == 1, F.col("amount"))
    monthly = (
        star.fact.join(star.date.select("date_id", "year", "month"), "date_id")
        .groupBy(F.struct(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).alias("month"),
                 "merchant_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("txns"), money(F.sum("amount")).alias("revenue"),
             F.count_if(F.col("is_fraud") == 1).alias("frauds"), money(F.sum(fraud_amount)).alias("fraud_loss"))
    )
    sums = [F.sum("txns").alias("txns"), money(F.sum("revenue")).alias("revenue"),
            F.sum("frauds").alias("frauds"), money(F.sum("fraud_loss")).alias("fraud_loss")]
    rows = (
        monthly.join(star.merchant.select("merchant_id", "category"), "merchant_id")
        .join(star.customer.select("customer_id", "state", "gender"), "customer_id")
        .groupBy(*ATTRIBUTES, "customer_id").agg(*sums).checkpoint()
    )
    for text in ["category", "state", "gender"]:
        rows = with_group_label(rows, text, "label").drop(text).withColumnRenamed("label", text)
    level = F.concat_ws("+", *(F.when(F.grouping(a) == 0, a) for a in ATTRIBUTES))
    cube = rows.cube(*ATTRIBUTES).agg(level.alias("level"), *sums, F.count_distinct("customer_id").alias("customers"))
    table = TableSet(spark, target or work_dir(spark, "dashboard-cube"))
    table.commit({"cube": cube.select(
        F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"),
        "month.year", "month.month", "category", "state", "gender", F.col("txns").alias("txn_count"), "revenue",
        F.col("frauds").alias("fraud_count"), loss("fraud_loss").alias("fraud_loss"), "customers",
    )})
    return table.read("cube")
