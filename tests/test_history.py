"""Cardholders over time.  All names are made up for the test."""

from fraudstar.plans.history import numbered_cardholders


def test_spellings_of_one_cardholder_share_a_number(spark):
    names = [("Ada", "Lovel", "1 Test Road"), ("ADA ", "Lovel", "1 test road"), ("Ada", "Lovel", "2 Test Road"), ("Ada", None, "1 Test Road")]
    names = spark.createDataFrame([*names, names[0]], "first_name string, last_name string, street string")
    holders = {(r.first_name, r.street): r.holder for r in numbered_cardholders(spark, names).collect()}
    assert len(holders) == 3 and len(set(holders.values())) == 2
    assert holders["Ada", "1 Test Road"] == holders["ADA ", "1 test road"]
