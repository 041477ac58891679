"""Warehouse builds and cardholder views against independent DuckDB formulations on the odd
tables.  Ids are left out of the comparison: their values are free, only uniqueness counts."""

import pytest

from fraudstar.plans import staging, warehouse
from helpers import duckdb_rows, rows


def K(x):
    return f"strip_accents(lower(rtrim({x})))"


def LEAST(x):
    """Least value under the collation, shown as its smallest spelling."""
    return f"(list({x} ORDER BY {K(x)}, {x}) FILTER (WHERE {x} IS NOT NULL))[1]"


VALID = ("CASE WHEN regexp_full_match(trans_datetime, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}') "
         "THEN try_strptime(trans_datetime, '%Y-%m-%d %H:%M:%S') END")
DOB = ("CASE WHEN regexp_full_match(min(dob), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') "
       "THEN CAST(try_strptime(min(dob), '%Y-%m-%d') AS DATE) END")


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_customer_dimension(spark, odd, tmp_path):
    sql = f"""
    SELECT min(first_name), min(last_name), {LEAST('gender')}, {DOB}, {LEAST('job')}, min(street),
           {LEAST('city')}, {LEAST('state')}, CAST(min(lat) AS DECIMAL(9,6)), CAST(min(lng) AS DECIMAL(9,6)),
           min(city_pop)
    FROM card_txn_raw GROUP BY {K('first_name')}, {K('last_name')}, {K('street')}"""
    got = warehouse.dim_customer_build(spark, odd, str(tmp_path / "c")).drop("customer_id")
    assert rows(got.collect()) == duckdb_rows(odd, sql)


def test_merchant_dimension(spark, odd, tmp_path):
    sql = f"""
    SELECT min(merchant), min(category), avg(merch_lat), avg(merch_lng)
    FROM card_txn_raw GROUP BY {K('merchant')}, {K('category')}"""
    expected = {(r[0], r[1]): (r[2], r[3]) for r in duckdb_rows(odd, sql)}
    got = {(r.merchant_name, r.category): (r.merch_lat, r.merch_lng)
           for r in warehouse.dim_merchant_build(spark, odd, str(tmp_path / "m")).collect()}
    assert set(got) == set(expected)
    for key, (lat, lng) in expected.items():
        for g, e in zip(got[key], (lat, lng)):
            assert (g is None) == (e is None)
            if e is not None:
                assert abs(float(g) - e) <= 1.000001e-6


def test_date_dimension(spark, odd, tmp_path):
    sql = f"""
    SELECT DISTINCT CAST(strftime(t, '%Y%m%d%H%M%S') AS BIGINT), t, year(t), month(t), day(t), hour(t), dayname(t),
           CASE WHEN dayofweek(t) IN (0, 6) THEN 1 ELSE 0 END
    FROM (SELECT {VALID} AS t FROM card_txn_raw) WHERE t IS NOT NULL"""
    got = warehouse.dim_date_build(spark, odd, str(tmp_path / "d"))
    assert rows(got.collect()) == duckdb_rows(odd, sql)


def test_fact_against_natural_keys(spark, odd, tmp_path):
    sql = f"""
    SELECT {K('first_name')}, {K('last_name')}, {K('street')}, {K('merchant')}, {K('category')},
           CAST(strftime(t, '%Y%m%d%H%M%S') AS BIGINT), amt, trans_num, is_fraud
    FROM (SELECT *, {VALID} AS t FROM card_txn_raw)
    WHERE t IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL
      AND merchant IS NOT NULL AND category IS NOT NULL"""
    out = str(tmp_path / "star")
    fact = warehouse.fact_transactions_build(spark, odd, out)
    customers = spark.read.parquet(f"{out}/dim_customer")
    merchants = spark.read.parquet(f"{out}/dim_merchant")
    ids = [r.transaction_id for r in fact.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > 0
    import unicodedata

    def k(s):
        s = unicodedata.normalize("NFKD", s.rstrip(" "))
        return "".join(ch for ch in s if not unicodedata.combining(ch)).lower()

    cust = {r.customer_id: (k(r.first_name), k(r.last_name), k(r.street)) for r in customers.collect()
            if r.first_name and r.last_name and r.street}
    merch = {r.merchant_id: (k(r.merchant_name), k(r.category)) for r in merchants.collect()
             if r.merchant_name and r.category}
    got = rows([(*cust[r.customer_id], *merch[r.merchant_id], r.date_id, r.amount, r.trans_num, r.is_fraud)
                for r in fact.collect()])
    assert got == duckdb_rows(odd, sql)


def test_cardholder_address_history(spark, odd):
    sql = f"""
    WITH l AS (
      SELECT *, {VALID} AS t FROM card_txn_raw
      WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL),
    v AS (SELECT * FROM l WHERE t IS NOT NULL),
    h AS (SELECT {K('first_name')} AS kf, {K('last_name')} AS kl, {K('street')} AS ks,
                 min(first_name) AS first_name, min(last_name) AS last_name, min(street) AS street
          FROM v GROUP BY 1, 2, 3)
    SELECT any_value(h.first_name), any_value(h.last_name), any_value(h.street), min(city), min(state), min(zip),
           min(t), max(t), CAST(count(*) AS BIGINT)
    FROM v JOIN h ON {K('v.first_name')} = h.kf AND {K('v.last_name')} = h.kl AND {K('v.street')} = h.ks
    GROUP BY h.kf, h.kl, h.ks, {K('city')}, {K('state')}, {K('zip')}"""
    got = staging.cardholder_address_history(spark, odd)
    assert rows(got.collect()) == duckdb_rows(odd, sql)


def test_customer_attribute_conflicts(spark, odd):
    attrs = ["gender", "dob", "job", "city", "state", "zip", "lat", "lng", "city_pop"]
    union = " UNION ALL ".join(
        f"SELECT first_name, last_name, street, '{a}' AS attribute, CAST({a} AS VARCHAR) AS value FROM c" for a in attrs
    )
    sql = f"""
    WITH c AS (SELECT * FROM card_txn_raw WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND street IS NOT NULL),
    h AS (SELECT {K('first_name')} AS kf, {K('last_name')} AS kl, {K('street')} AS ks,
                 min(first_name) AS first_name, min(last_name) AS last_name, min(street) AS street FROM c GROUP BY 1, 2, 3),
    v AS ({union})
    SELECT any_value(h.first_name), any_value(h.last_name), any_value(h.street), attribute,
           CAST(count(DISTINCT {K('value')}) AS BIGINT)
    FROM v JOIN h ON {K('v.first_name')} = h.kf AND {K('v.last_name')} = h.kl AND {K('v.street')} = h.ks
    WHERE value IS NOT NULL
    GROUP BY h.kf, h.kl, h.ks, attribute HAVING count(DISTINCT {K('value')}) >= 2"""
    got = staging.customer_attribute_conflicts(spark, odd)
    assert rows(got.collect()) == duckdb_rows(odd, sql)
