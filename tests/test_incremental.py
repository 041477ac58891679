"""Loading staged lines into a star schema that exists.  All cardholders and transactions are made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from helpers import counted, raw_line, write_raw, write_star

from fraudstar.plans.incremental import adopt_star, load_lines, star_at, star_incremental_load
from fraudstar.sources.parted import PartedTables
from fraudstar.sources.schemas import STAR_SCHEMAS
from fraudstar.sources.tables import read_raw, read_table

ADA = (7, "Ada", "Lovel", "F", dt.date(1980, 1, 1), "Engineer", "1 Test Road", "Testville", "TX", None, None, 1000)
SHOP = (3, "Test Shop", "grocery_instore", None, None)
MARCH = (5, dt.datetime(2019, 3, 7, 9, 5, 1), 2019, 3, 7, 9, "Thursday", 0)
APRIL = (6, dt.datetime(2019, 4, 1, 8, 0, 0), 2019, 4, 1, 8, "Monday", 0)


@pytest.fixture()
def root(spark, tmp_root):
    write_star(
        spark, tmp_root,
        fact=[
            (10, 7, 3, 5, Decimal("10.00"), "loaded", 0), (11, 7, 3, 5, Decimal("10.00"), "loaded", 0),
            (12, 7, 3, 6, Decimal("5.00"), "same", 0), (13, None, None, 99, Decimal("1.00"), "undated", 0), (14, 7, 3, 6, None, None, 0),
        ],
        customers=[ADA, (9, *ADA[1:])], merchants=[SHOP], dates=[MARCH, APRIL],
    )
    write_raw(spark, tmp_root, [
        raw_line(trans_num="loaded", is_fraud=0),
        raw_line(trans_num="loaded", is_fraud=1, row_idx=1, arrived_at=dt.datetime(2019, 3, 20)),
        raw_line(trans_num="same", amt=Decimal("5.00"), row_idx=2),
        raw_line(trans_num="undated", amt=Decimal("2.50"), row_idx=3, street=None),
        raw_line(trans_num="known", row_idx=4, first_name="ADA ", trans_datetime="2019-3-7 9:5:1"),
        raw_line(trans_num="new-1", row_idx=5, first_name="Bo", trans_datetime="2019-05-02 10:00:00"),
        raw_line(trans_num="new-2", row_idx=6, first_name="bo", merchant="Other Shop", trans_datetime="2019-05-02 10:00:00"),
        raw_line(trans_num="left out", row_idx=7, category=None),
        raw_line(trans_num="bad time", row_idx=8, trans_datetime="2019-02-30 10:00:00"),
    ])
    return tmp_root


EXPECTED = [
    ("known", "inserted", Decimal("10.00"), 0, 7, 3, 5),
    ("loaded", "updated", Decimal("10.00"), 1, None, None, None),
    ("new-1", "inserted", Decimal("10.00"), 0, None, 3, None),
    ("new-2", "inserted", Decimal("10.00"), 0, None, None, None),
    ("undated", "updated", Decimal("2.50"), 0, None, None, None),
]


def facts(star):
    return {(r.transaction_id, r.trans_num): r for r in star.read("fact_transactions").collect()}


def test_new_lines_and_late_labels_reach_the_star_once(spark, root, tmp_path):
    out = str(tmp_path / "star")
    assert sorted(map(tuple, star_incremental_load(spark, root, out).collect())) == EXPECTED
    star = star_at(spark, out)
    loaded = facts(star)
    assert {number for number, _ in loaded} == set(range(10, 18))
    assert [loaded[k, "loaded"].is_fraud for k in (10, 11)] == [1, 1]
    assert (loaded[13, "undated"].amount, loaded[14, None].amount, loaded[12, "same"].amount) == (Decimal("2.50"), None, Decimal("5.00"))
    assert sorted(r.customer_id for r in star.read("dim_customer").collect()) == [7, 9, 10]
    assert sorted((r.merchant_id, r.merchant_name) for r in star.read("dim_merchant").collect()) == [(3, "Test Shop"), (4, "Other Shop")]
    assert sorted(r.date_id for r in star.read("dim_date").collect()) == [5, 6, 7]
    assert {r.customer_id for (_, name), r in loaded.items() if name in ("new-1", "new-2")} == {10}
    untouched = [p for p in star.state()[1] if p.month == 201904]
    assert star_incremental_load(spark, root, out).collect() == []
    assert facts(star) == loaded and [p for p in star.state()[1] if p.month == 201904] == untouched


@pytest.mark.parametrize("step", ["fact_transactions", "publish"])
def test_a_load_that_stopped_is_simply_repeated(spark, root, tmp_path, monkeypatch, step):
    out = str(tmp_path / "star")
    write, publish, stopped = PartedTables.write, PartedTables.publish, []

    def stop(self, *args, **kwargs):
        started = self.state()[0] > 0
        if started and not stopped and step in ("publish", args[1] if len(args) > 1 else None):
            stopped.append(step)
            raise RuntimeError("stopped")
        return (publish if step == "publish" else write)(self, *args, **kwargs)

    monkeypatch.setattr(PartedTables, "publish" if step == "publish" else "write", stop)
    with pytest.raises(RuntimeError):
        star_incremental_load(spark, root, out)
    assert len(facts(star_at(spark, out))) == 5
    assert sorted(map(tuple, star_incremental_load(spark, root, out).collect())) == EXPECTED
    assert len(facts(star_at(spark, out))) == 8


def test_a_load_reads_the_feed_once(spark, root, tmp_path):
    star = star_at(spark, str(tmp_path / "star"))
    adopt_star(star, {name: read_table(spark, root, name) for name in STAR_SCHEMAS})
    lines, seen = counted(spark, read_raw(spark, root))
    assert sorted(map(tuple, load_lines(star, lines).collect())) == EXPECTED
    assert seen.value == 9
