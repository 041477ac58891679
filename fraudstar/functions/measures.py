"""The reports' measures, in exact arithmetic.

Money is ``decimal(10,2)`` and is summed exactly.  Rates and averages are divided as decimals and
rounded once, half away from zero; doing it in double would turn 23 frauds in 160 lines into
14.37 instead of 14.38.  Division by zero gives NULL.

A ``Measure`` has an aggregate over detail rows and a way to merge partial results, so reports
can aggregate facts by a foreign key first and merge after joining the dimension: a fact row is
shuffled at most once, as a partial aggregate, whatever the report's grouping.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(10,2)"
MONEY_SUM = "decimal(20,2)"
MONEY_AVG = "decimal(14,2)"
PERCENT = "decimal(5,2)"


@dataclass(frozen=True)
class Measure:
    name: str
    detail: Callable[[], Column]
    merge: Callable[[Column], Column]

    def partial(self) -> Column:
        return self.detail().alias(self.name)

    def merged(self) -> Column:
        return self.merge(F.col(self.name)).alias(self.name)


def _is_fraud() -> Column:
    return F.col("is_fraud") == 1


TXN_COUNT = Measure("txn_count", lambda: F.count(F.lit(1)), F.sum)
REVENUE = Measure("revenue", lambda: F.sum("amount"), F.sum)
AMOUNT_COUNT = Measure("amount_count", lambda: F.count("amount"), F.sum)
FRAUD_COUNT = Measure("fraud_count", lambda: F.sum("is_fraud"), F.sum)
FRAUD_LOSS = Measure("fraud_loss", lambda: F.sum(F.when(_is_fraud(), F.col("amount"))), F.sum)
MAX_AMOUNT = Measure("max_amount", lambda: F.max("amount"), F.max)
MIN_AMOUNT = Measure("min_amount", lambda: F.min("amount"), F.min)
AMOUNT_SQUARES = Measure("amount_squares", lambda: F.sum(F.col("amount") * F.col("amount")), F.sum)

# Every measure above; a shared per-key aggregate carries all of them.
STANDARD_MEASURES = [TXN_COUNT, REVENUE, AMOUNT_COUNT, FRAUD_COUNT, FRAUD_LOSS, MAX_AMOUNT, MIN_AMOUNT, AMOUNT_SQUARES]


def partials(measures: Sequence[Measure]) -> list[Column]:
    return [m.partial() for m in measures]


def merges(measures: Sequence[Measure]) -> list[Column]:
    return [m.merged() for m in measures]


def money(c: str | Column) -> Column:
    """A sum of money in the reports' type."""
    c = F.col(c) if isinstance(c, str) else c
    return c.cast(MONEY_SUM)


def count(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return c.cast("bigint")


def loss(c: str | Column) -> Column:
    """Fraud loss: 0.00 when there is no fraudulent amount."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0)).cast(MONEY_SUM)


def rate_pct(part: str | Column, whole: str | Column, type_: str = PERCENT) -> Column:
    """100 * part / whole, exact, rounded once half away from zero; NULL when whole is 0 or NULL.

    Both operands are ``decimal(20,0)`` so that Spark keeps 18 decimal places in the quotient,
    far more than the distance from any ratio of counts to a rounding boundary needs.
    """
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    hundredfold = (p.cast("decimal(18,0)") * F.lit(100)).cast("decimal(20,0)")
    return F.round(F.try_divide(hundredfold, w.cast("decimal(20,0)")), 2).cast(type_)


def share_pct(part: str | Column, whole: str | Column, type_: str = PERCENT) -> Column:
    """100 * part / whole for sums of money, exact, rounded once; NULL when whole is 0 or NULL."""
    p = F.col(part) if isinstance(part, str) else part
    w = F.col(whole) if isinstance(whole, str) else whole
    hundredfold = (p.cast(MONEY_SUM) * F.lit(100)).cast("decimal(22,2)")
    return F.round(F.try_divide(hundredfold, w.cast(MONEY_SUM)), 2).cast(type_)


def mean_money(total: str | Column, n: str | Column) -> Column:
    """total / n rounded once to cents, half away from zero; NULL when n is 0."""
    t = F.col(total) if isinstance(total, str) else total
    k = F.col(n) if isinstance(n, str) else n
    return F.round(F.try_divide(t.cast(MONEY_SUM), k.cast("decimal(20,0)")), 2).cast(MONEY_AVG)


# Output columns built from the merged measures, by report column name.
def kpi_columns(names: Sequence[str]) -> list[Column]:
    out = []
    for name in names:
        if name in ("txn_count", "fraud_count", "amount_count"):
            out.append(count(name).alias(name))
        elif name == "revenue":
            out.append(money("revenue").alias(name))
        elif name == "fraud_loss":
            out.append(loss("fraud_loss").alias(name))
        elif name == "fraud_rate_pct":
            out.append(rate_pct("fraud_count", "txn_count").alias(name))
        elif name == "avg_amount":
            out.append(mean_money("revenue", "amount_count").alias(name))
        elif name in ("max_amount", "min_amount"):
            out.append(F.col(name).cast(MONEY).alias(name))
        else:
            out.append(F.col(name))
    return out


# Which merged measures each output column needs.
NEEDS = {
    "txn_count": [TXN_COUNT],
    "revenue": [REVENUE],
    "fraud_count": [FRAUD_COUNT],
    "fraud_loss": [FRAUD_LOSS],
    "fraud_rate_pct": [FRAUD_COUNT, TXN_COUNT],
    "avg_amount": [REVENUE, AMOUNT_COUNT],
    "max_amount": [MAX_AMOUNT],
    "min_amount": [MIN_AMOUNT],
    "amount_count": [AMOUNT_COUNT],
}


def measures_for(columns: Sequence[str]) -> list[Measure]:
    seen: dict[str, Measure] = {}
    for c in columns:
        for m in NEEDS.get(c, []):
            seen.setdefault(m.name, m)
    return list(seen.values())
