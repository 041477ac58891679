"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import importlib
from decimal import Decimal

import duckdb
from pyspark.sql import functions as F

from fraudstar.sources import schemas

PLAN_MODULES = [
    "fraudstar.plans.reports",
    "fraudstar.plans.trends",
    "fraudstar.plans.anomalies",
    "fraudstar.plans.findings",
    "fraudstar.plans.approx",
    "fraudstar.plans.staging",
    "fraudstar.plans.quality",
    "fraudstar.plans.warehouse",
    "fraudstar.plans.variants",
    "fraudstar.plans.risk",
    "fraudstar.plans.monitoring",
    "fraudstar.plans.ingest",
    "fraudstar.plans.review",
    "fraudstar.plans.cube",
    "fraudstar.plans.incremental",
    "fraudstar.plans.history",
    "fraudstar.plans.journeys",
]

TABLES = ["card_txn_raw", "dim_customer", "dim_merchant", "dim_date", "fact_transactions", "dashboard_version", "dashboard_row"]


def query(name: str):
    """The library function named ``name``."""
    for module in PLAN_MODULES:
        m = importlib.import_module(module)
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, list):
        return tuple(value)
    return value


def rows(values) -> list[tuple]:
    return sorted((tuple(normalise(v) for v in r) for r in values), key=repr)


def duckdb_rows(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return rows(con.execute(sql).fetchall())


def write_table(spark, root: str, name: str, data: list[tuple], schema) -> None:
    spark.createDataFrame(data, schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def write_star(spark, root: str, fact=(), customers=(), merchants=(), dates=()) -> None:
    """Write the four star tables (typed as the warehouse stores them) under ``root``."""
    write_table(spark, root, "fact_transactions", list(fact), schemas.FACT_TRANSACTIONS)
    write_table(spark, root, "dim_customer", list(customers), schemas.DIM_CUSTOMER)
    write_table(spark, root, "dim_merchant", list(merchants), schemas.DIM_MERCHANT)
    write_table(spark, root, "dim_date", list(dates), schemas.DIM_DATE)


def raw_line(**kw) -> tuple:
    """One delivered line with defaults for every column (values are made up for tests)."""
    base = {
        "row_idx": 0, "trans_datetime": "2019-03-07 09:05:01", "cc_num": 4100000000000001,
        "merchant": "Test Shop", "category": "grocery_instore", "amt": Decimal("10.00"),
        "first_name": "Ada", "last_name": "Lovel", "gender": "F", "street": "1 Test Road",
        "city": "Testville", "state": "TX", "zip": "01234", "lat": 30.0, "lng": -90.0,
        "city_pop": 1000, "job": "Engineer", "dob": "1980-01-01", "trans_num": "t0",
        "unix_time": 0, "merch_lat": 30.1, "merch_lng": -90.1, "is_fraud": 0,
        "src_file": "txn_20190308_s00_b0.csv", "arrived_at": dt.datetime(2019, 3, 8, 10, 0, 0),
    }
    base.update(kw)
    return tuple(base[f.name] for f in schemas.RAW.fields)


def write_raw(spark, root: str, lines: list[tuple]) -> None:
    write_table(spark, root, "card_txn_raw", lines, schemas.RAW)


def counted(spark, lines):
    """``lines`` and a counter of how often one of them is read."""
    seen = spark.sparkContext.accumulator(0)

    def count(number):
        seen.add(1)
        return number

    return lines.withColumn("trans_num", F.udf(count, "string").asNondeterministic()("trans_num")), seen
