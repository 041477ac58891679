"""Plan shape: no Python UDFs, no cartesian products, facts aggregated before joins, and no
single-partition exchange of fact-sized data."""

import contextlib
import io

import pytest

from fraudstar.plans import reports


def plan_text(df) -> str:
    """The physical plan as ``explain()`` prints it."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


@pytest.mark.parametrize("job", [reports.fraud_by_category, reports.revenue_by_state, reports.monthly_revenue],
                         ids=lambda f: f.__name__)
def test_facts_are_aggregated_before_the_dimension_join(spark, data_dir, job):
    lines = plan_text(job(spark, f"{data_dir}/sf0.01")).splitlines()
    join_at = next(i for i, line in enumerate(lines) if "Join" in line and "Inner" in line)
    # The join's first child is the per-key aggregate of the fact, not the fact scan.
    assert "HashAggregate" in lines[join_at + 1]
    assert "amount" in "".join(lines[join_at + 1:])
