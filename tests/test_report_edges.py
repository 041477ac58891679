"""Hand-computed cases for the reports' traps: exact rounding, overlapping bands, collation
groups, NULL groups, ties, windows over missing months and the population deviation."""

import datetime as dt
from decimal import Decimal as D

from fraudstar.plans import anomalies, findings, reports, trends
from helpers import write_star

MERCHANTS = [
    (1, "Shop A", "grocery_instore", D("1"), D("1")),
    (2, "Shop B", "GROCERY_INSTORE ", D("1"), D("1")),  # same category group as merchant 1
    (3, "Shop C", None, D("1"), D("1")),
    (4, "Shop D", "travel", D("1"), D("1")),
]


def date_row(date_id, ts):
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    wd = names[ts.weekday()]
    return (date_id, ts, ts.year, ts.month, ts.day, ts.hour, wd, int(ts.weekday() >= 5))


def test_fraud_rate_is_exact_decimal(spark, tmp_root):
    # 23 frauds in 160 facts: 14.375 % rounds half away from zero to 14.38 (double gives 14.37).
    fact = [(i, 1, 1, 1, D("1.00"), f"t{i}", 1 if i < 23 else 0) for i in range(160)]
    write_star(spark, tmp_root, fact, merchants=MERCHANTS[:1], dates=[date_row(1, dt.datetime(2019, 1, 1, 10))])
    row = reports.kpi_overview(spark, tmp_root).first()
    assert row.fraud_rate_pct == D("14.38")
    assert row.txn_count == 160 and row.fraud_count == 23


def test_kpi_overview_on_empty_fact(spark, tmp_root):
    write_star(spark, tmp_root)
    rows = reports.kpi_overview(spark, tmp_root).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.txn_count == 0
    assert r.revenue is None and r.avg_amount is None and r.fraud_rate_pct is None


def test_average_rounds_once(spark, tmp_root):
    # 0.01 + 0.02 + 0.02 = 0.05 over 3 = 0.01666.. -> 0.02; a NULL amount is not counted.
    fact = [(1, 1, 1, 1, D("0.01"), "a", 0), (2, 1, 1, 1, D("0.02"), "b", 0),
            (3, 1, 1, 1, D("0.02"), "c", 0), (4, 1, 1, 1, None, "d", 0)]
    write_star(spark, tmp_root, fact, merchants=MERCHANTS[:1])
    r = reports.kpi_overview(spark, tmp_root).first()
    assert r.avg_amount == D("0.02") and r.txn_count == 4 and r.revenue == D("0.05")


def test_amount_bands_overlap_first_match_wins(spark, tmp_root):
    amounts = [D("-5"), D("9.99"), D("10"), D("50"), D("50.01"), D("100"), D("500"), D("500.01"), None]
    fact = [(i, 1, 1, 1, a, f"t{i}", 0) for i, a in enumerate(amounts)]
    write_star(spark, tmp_root, fact)
    got = {r.amount_band: r.txn_count for r in reports.fraud_by_amount_band(spark, tmp_root).collect()}
    assert got == {
        "1) Unter 10 USD": 2,
        "2) 10 - 50 USD": 2,
        "3) 50 - 100 USD": 2,
        "4) 100 - 500 USD": 1,
        "5) Über 500 USD": 2,
    }
    order = [r.amount_band for r in reports.fraud_by_amount_band(spark, tmp_root).collect()]
    assert order == sorted(order)


def test_categories_group_under_collation_and_null_is_a_group(spark, tmp_root):
    fact = [(1, 1, 1, 1, D("10"), "a", 1), (2, 1, 2, 1, D("20"), "b", 0), (3, 1, 3, 1, D("5"), "c", 0),
            (4, 1, 99, 1, D("7"), "d", 1), (5, 1, None, 1, D("7"), "e", 1)]  # dangling and NULL merchant left out
    write_star(spark, tmp_root, fact, merchants=MERCHANTS)
    got = {r.category: (r.txn_count, r.fraud_count, r.fraud_loss) for r in reports.fraud_by_category(spark, tmp_root).collect()}
    assert got == {"GROCERY_INSTORE ": (2, 1, D("10.00")), None: (1, 0, D("0.00"))}


def test_top_merchants_nulls_last_and_limit(spark, tmp_root):
    fact = [(i, 1, (i % 4) + 1, 1, D(str(10 * (i % 4))) if i % 4 else None, f"t{i}", 0) for i in range(8)]
    write_star(spark, tmp_root, fact, merchants=MERCHANTS)
    got = [(r.merchant_name, r.revenue) for r in reports.top_merchants_by_revenue(spark, tmp_root, n=3).collect()]
    assert got == [("Shop D", D("60.00")), ("Shop C", D("40.00")), ("Shop B", D("20.00"))]
    assert reports.top_merchants_by_revenue(spark, tmp_root, n=10).collect()[-1].revenue is None


def test_rank_ties_share_and_leave_a_gap(spark, tmp_root):
    merchants = [(1, "a", "x", None, None), (2, "b", "y", None, None), (3, "c", "z", None, None)]
    fact = [(1, 1, 1, 1, D("100"), "a", 0), (2, 1, 2, 1, D("100"), "b", 0), (3, 1, 3, 1, D("50"), "c", 0)]
    write_star(spark, tmp_root, fact, merchants=merchants)
    got = {r.category: r.revenue_rank for r in trends.category_ranking(spark, tmp_root).collect()}
    assert got == {"x": 1, "y": 1, "z": 3}


def _monthly_star(spark, root, revenues):
    dates, fact = [], []
    for i, ((y, m), rev) in enumerate(revenues):
        dates.append(date_row(i + 1, dt.datetime(y, m, 1, 12)))
        fact.append((i + 1, 1, 1, i + 1, D(rev), f"t{i}", 0))
    write_star(spark, root, fact, merchants=MERCHANTS[:1], dates=dates)


def test_moving_average_skips_absent_months(spark, tmp_root):
    _monthly_star(spark, tmp_root, [((2019, 11), "10"), ((2019, 12), "20"), ((2020, 2), "60"), ((2020, 3), "100")])
    got = [r.revenue_ma for r in trends.monthly_moving_average(spark, tmp_root).collect()]
    assert got == [D("10.00"), D("15.00"), D("30.00"), D("60.00")]


def test_year_to_date_restarts_each_year(spark, tmp_root):
    _monthly_star(spark, tmp_root, [((2019, 1), "10"), ((2019, 2), "20"), ((2020, 1), "60"), ((2020, 2), "100")])
    got = [(r.revenue_ytd, r.year_share_pct) for r in trends.revenue_year_to_date(spark, tmp_root).collect()]
    assert got == [(D("10.00"), D("33.33")), (D("30.00"), D("66.67")), (D("60.00"), D("37.50")), (D("160.00"), D("62.50"))]


def test_growth_against_nearest_earlier_month(spark, tmp_root):
    _monthly_star(spark, tmp_root, [((2019, 1), "10"), ((2019, 3), "15"), ((2019, 4), "0"), ((2019, 5), "5")])
    got = [(r.prev_revenue, r.growth_pct) for r in trends.monthly_revenue_growth(spark, tmp_root).collect()]
    assert got == [(None, None), (D("10.00"), D("50.00")), (D("15.00"), D("-100.00")), (D("0.00"), None)]


def test_anomaly_uses_population_deviation(spark, tmp_root):
    # Ten amounts of 10 and one of 120: mean 20, population sigma 31.62, one outlier at z 3.16.
    amounts = [D("10")] * 10 + [D("120")]
    fact = [(i, 1, 1, 1, a, f"t{i}", 1 if a > 100 else 0) for i, a in enumerate(amounts)]
    write_star(spark, tmp_root, fact, merchants=MERCHANTS[:1])
    scores = anomalies.amount_anomaly_scores(spark, tmp_root).collect()
    assert [(r.transaction_id, r.z_score) for r in scores] == [(10, 3.16)]
    assert abs(scores[0].mean_amount - 20.0) < 1e-12
    summary = anomalies.amount_anomaly_summary(spark, tmp_root).first()
    assert (summary.anomaly_count, summary.fraud_count, summary.fraud_rate_pct) == (1, 1, D("100.00"))


def test_constant_category_has_no_anomalies(spark, tmp_root):
    fact = [(i, 1, 1, 1, D("10"), f"t{i}", 0) for i in range(5)]
    write_star(spark, tmp_root, fact, merchants=MERCHANTS[:1])
    assert anomalies.amount_anomaly_summary(spark, tmp_root).count() == 0


def test_exact_quantiles_nearest_rank(spark, tmp_root):
    fact = [(i, 1, 1, 1, D(i + 1), f"t{i}", 0) for i in range(10)]  # amounts 1..10
    write_star(spark, tmp_root, fact, merchants=MERCHANTS[:1])
    r = anomalies.amount_quantiles_by_category(spark, tmp_root).first()
    assert (r.amount_count, r.p50, r.p90, r.p99) == (10, D("5.00"), D("9.00"), D("10.00"))


def test_age_band_on_leap_day_birthday(spark, tmp_root):
    customers = [
        (1, "A", "B", "F", dt.date(2000, 2, 29), "x", "s", "c", "TX", None, None, 1),
        (2, "C", "D", "M", None, "x", "s", "c", "TX", None, None, 1),
    ]
    fact = [(1, 1, 1, 1, D("1"), "a", 0), (2, 2, 1, 1, D("1"), "b", 0)]
    write_star(spark, tmp_root, fact, customers=customers, merchants=MERCHANTS[:1])
    on_28 = {r.age_band for r in reports.fraud_by_age_band(spark, tmp_root, "2025-02-28").collect()}
    on_01 = {r.age_band for r in reports.fraud_by_age_band(spark, tmp_root, "2025-03-01").collect()}
    assert on_28 == {"1) Unter 25", "6) 65+"}
    assert on_01 == {"2) 25-34", "6) 65+"}


def test_key_findings_has_five_rows(spark, tmp_root):
    customers = [(1, "A", "B", "F", dt.date(1990, 1, 1), "x", "s", "c", "TX", None, None, 1)]
    fact = [(1, 1, 1, 1, D("700"), "a", 1), (2, 1, 4, 2, D("5"), "b", 0)]
    dates = [date_row(1, dt.datetime(2019, 1, 1, 23)), date_row(2, dt.datetime(2019, 1, 2, 8))]
    write_star(spark, tmp_root, fact, customers=customers, merchants=MERCHANTS, dates=dates)
    got = {r.finding: (r.label, r.value) for r in findings.key_findings(spark, tmp_root, "2020-06-30").collect()}
    assert got["riskiest_hour"] == ("23", D("100.00"))
    assert got["riskiest_category"] == ("grocery_instore", D("100.00"))
    assert got["riskiest_amount_band"] == ("5) Über 500 USD", D("100.00"))
    assert got["top_state_by_revenue"] == ("TX", D("705.00"))
    assert len(got) == 5


def test_reports_on_a_star_not_loaded_yet(spark, tmp_root):
    assert reports.kpi_overview(spark, f"{tmp_root}/nothing").first().txn_count == 0
    assert reports.fraud_by_category(spark, f"{tmp_root}/nothing").count() == 0
