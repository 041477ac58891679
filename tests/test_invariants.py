"""Cross-report invariants on the sf0.01 tables."""

from decimal import Decimal as D

from pyspark.sql import functions as F

from fraudstar.plans import reports, trends, warehouse
from fraudstar.sources.tables import read_raw


def test_grouped_reports_add_up_to_the_overview(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    kpi = reports.kpi_overview(spark, root).first()
    bands = reports.fraud_by_amount_band(spark, root).collect()
    assert sum(r.txn_count for r in bands) == kpi.txn_count
    assert sum(r.fraud_count for r in bands) == kpi.fraud_count
    hours = reports.hourly_activity(spark, root).collect()
    months = reports.monthly_revenue(spark, root).collect()
    assert sum(r.txn_count for r in hours) == sum(r.txn_count for r in months)
    assert sum((r.revenue or D(0)) for r in hours) == sum((r.revenue or D(0)) for r in months)
    total_loss = reports.total_fraud_loss(spark, root).first().fraud_loss
    assert sum(r.fraud_loss for r in bands) == total_loss


def test_year_to_date_ends_at_the_yearly_revenue(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    ytd = trends.revenue_year_to_date(spark, root).collect()
    last = {}
    for r in ytd:
        last[r.year] = r.revenue_ytd
    yearly = {r.year: r.revenue for r in reports.yearly_kpis(spark, root).collect()}
    assert last == yearly


def test_fact_rows_plus_left_out_lines_equal_staged_lines(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.01"
    raw = read_raw(spark, root)
    fact = warehouse.fact_transactions_build(spark, root, f"{tmp_root}/star")
    left_out = warehouse.fact_left_out(raw).where("outcome = 'left_out'").first().lines
    assert fact.count() + left_out == raw.count()


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    before = sorted(reports.fraud_by_state(spark, root).collect())
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = sorted(reports.fraud_by_state(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
