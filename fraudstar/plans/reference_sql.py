"""Reference SQL for DuckDB, one file per query in ``sql/``, stating what the query returns.

Each statement reads the tables as views named after them (``fact_transactions``,
``dim_merchant``, ``card_txn_raw`` ...).  Text keys compare as ``strip_accents(lower(rtrim(x)))``,
DuckDB's nearest match for the warehouse collation, and exact rounding is written in integer
arithmetic, so the statements are independent of both Spark's and DuckDB's decimal rules.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("fraudstar.plans").joinpath("sql")
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
