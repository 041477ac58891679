"""Refreshes: the dashboard publishes exactly the reports, and a second star refresh writes the
same tables."""

import datetime as dt
from decimal import Decimal

from fraudstar.plans import refresh
from fraudstar.sources.storage import TableSet
from fraudstar.sources.tables import shared_star
from helpers import rows, write_star


def test_dashboard_tables_equal_the_reports(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.01"
    counts = {r.table_name: r.row_count for r in refresh.dashboard_tables_publish(spark, root, tmp_root).collect()}
    published = TableSet(spark, tmp_root)
    for name, report in refresh.dashboard_reports().items():
        table = published.read(name)
        assert table.count() == counts[name]
        assert rows(table.collect()) == rows(report(spark, root).collect()), name


def test_star_refresh_is_repeatable(spark, data_dir, tmp_root):
    root = f"{data_dir}/sf0.01"
    first = {r.table_name: r.row_count for r in refresh.star_schema_refresh(spark, root, tmp_root).collect()}
    star = TableSet(spark, tmp_root)
    v1 = star.version()
    tables = {name: rows(spark.read.parquet(f"{star.root(v1)}/{name}.parquet").collect())
              for name in ["dim_customer", "dim_merchant", "dim_date", "fact_transactions"]}
    second = {r.table_name: r.row_count for r in refresh.star_schema_refresh(spark, root, tmp_root).collect()}
    v2 = star.version()
    assert v2 == v1 + 1 and first == second
    for name, content in tables.items():
        assert rows(spark.read.parquet(f"{star.root(v2)}/{name}.parquet").collect()) == content, name
    assert first["staging"] == spark.read.parquet(f"{root}/card_txn_raw.parquet").count()
    assert first["staging"] >= first["fact_transactions"] + first["quarantine"]


def test_reports_by_time_share_one_row_per_hour(spark, tmp_root):
    times = [dt.datetime(2019, 3, 7, 9, 5, second) for second in range(50)]
    write_star(
        spark, tmp_root,
        fact=[(i, None, None, i, Decimal("2.00"), f"t{i}", 0) for i in range(50)],
        dates=[(i, t, 2019, 3, 7, 9, "Thursday", 0) for i, t in enumerate(times)],
    )
    with shared_star(spark, tmp_root) as star:
        assert sum(shared.count() for shared in star.cubes.values()) == 1
        (hour,) = refresh.reports.hourly_activity(spark, tmp_root).collect()
    assert hour == refresh.reports.hourly_activity(spark, tmp_root).first() and hour.txn_count == 50
