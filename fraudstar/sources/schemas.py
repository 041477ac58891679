"""Table schemas of the staging feed and the star schema.

The raw feed keeps every delivered field as it arrived (times and birth dates as text), so
that nothing is lost before the conform step decides what is valid.  The star tables carry
the warehouse types: exact decimals for money and coordinates, ``timestamp_ntz`` for the
zone-less transaction clock.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 fields of a delivered CSV line, in file order after the leading line index.
STAGING_FIELDS = [
    ("trans_datetime", T.StringType()),
    ("cc_num", T.LongType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DecimalType(10, 2)),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.StringType()),
    ("lat", T.DoubleType()),
    ("lng", T.DoubleType()),
    ("city_pop", T.IntegerType()),
    ("job", T.StringType()),
    ("dob", T.StringType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DoubleType()),
    ("merch_lng", T.DoubleType()),
    ("is_fraud", T.IntegerType()),
]

STAGING_COLUMNS = [name for name, _ in STAGING_FIELDS]

STAGING = T.StructType([T.StructField(n, t, True) for n, t in STAGING_FIELDS])

# A delivered CSV file: an unnamed line index, then the 22 staging fields.
CSV_LINE = T.StructType([T.StructField("row_idx", T.LongType(), True)] + list(STAGING.fields))

# The landing feed: staging fields plus where and when each line was delivered.
RAW = T.StructType(
    [T.StructField("row_idx", T.LongType(), False)]
    + list(STAGING.fields)
    + [
        T.StructField("src_file", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
    ]
)

DIM_CUSTOMER = T.StructType([
    T.StructField("customer_id", T.LongType(), False),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("gender", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("job", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("lat", T.DecimalType(9, 6)),
    T.StructField("lng", T.DecimalType(9, 6)),
    T.StructField("city_pop", T.IntegerType()),
])

DIM_MERCHANT = T.StructType([
    T.StructField("merchant_id", T.LongType(), False),
    T.StructField("merchant_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("merch_lat", T.DecimalType(9, 6)),
    T.StructField("merch_lng", T.DecimalType(9, 6)),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType(), False),
    T.StructField("full_date", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("day", T.IntegerType()),
    T.StructField("hour", T.IntegerType()),
    T.StructField("weekday", T.StringType()),
    T.StructField("is_weekend", T.IntegerType()),
])

FACT_TRANSACTIONS = T.StructType([
    T.StructField("transaction_id", T.LongType(), False),
    T.StructField("customer_id", T.LongType()),
    T.StructField("merchant_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("amount", T.DecimalType(10, 2)),
    T.StructField("trans_num", T.StringType()),
    T.StructField("is_fraud", T.IntegerType()),
])

STAR_SCHEMAS = {
    "dim_customer": DIM_CUSTOMER,
    "dim_merchant": DIM_MERCHANT,
    "dim_date": DIM_DATE,
    "fact_transactions": FACT_TRANSACTIONS,
}

# Widths of the warehouse's text columns, in characters.
COLUMN_WIDTHS = {
    "first_name": 50,
    "last_name": 50,
    "gender": 1,
    "street": 150,
    "city": 100,
    "state": 2,
    "job": 100,
    "merchant": 150,
    "category": 80,
    "trans_num": 50,
}
