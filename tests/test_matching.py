"""Probable matches on customers that are made up for the test, with planted misspellings, moves, namesakes and couples."""

import datetime as dt
import random

import pytest

from fraudstar.plans.matching import probable_matches

SYLLABLES = "ba do ke li mu na po ri su ta ve zo gra ster lin mond hal wick".split()


def name(rng, n):
    return "".join(rng.choice(SYLLABLES) for _ in range(n)).title()


def slip(rng, text):
    at = rng.randrange(len(text))
    if text[at].isdigit():
        return text[:at] + str((int(text[at]) + 1) % 10) + text[at + 1 :]
    return text[:at] + rng.choice(["", "x", text[at] + "q"]) + text[at + 1 :]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@pytest.fixture(scope="module")
def people():
    rng = random.Random(2)
    firsts = [name(rng, 2) for _ in range(60)]
    people = [
        [rng.choice(firsts), name(rng, 3), f"{rng.randrange(1, 900)} {name(rng, 3)} Road", dt.date(1940, 1, 1) + dt.timedelta(rng.randrange(22_000))]
        for _ in range(700)
    ]
    planted = set()
    for k in range(100):
        copy = list(people[k])
        field = k % 5
        if field < 3:
            copy[field] = slip(rng, copy[field])
        elif field == 3:
            copy[3] = copy[3].replace(day=copy[3].day % 9 + 1 if copy[3].day < 10 else copy[3].day)
        else:
            copy[0] = copy[0].upper() + " "
        planted.add((k, len(people)))
        people.append(copy)
    for k in range(100, 140):
        people.append([name(rng, 4), people[k][1], people[k][2], people[k][3] + dt.timedelta(4444)])
        people.append([people[k][0], people[k][1], f"{rng.randrange(1, 900)} {name(rng, 4)} Lane", people[k][3] + dt.timedelta(5555)])
    people += [[None, *people[200][1:]], [None] * 4, [None] * 4, ["", "", "", None]]
    return people, planted


SCHEMA = "customer_id long, first_name string, last_name string, street string, date_of_birth date, block string, learned int"


def test_planted_misspellings_are_found_and_strangers_are_not(spark, people):
    people, planted = people
    customers = spark.createDataFrame([(i, *p, "x", 1) for i, p in enumerate(people)], SCHEMA)
    found = {(r.customer_id_a, r.customer_id_b): r.match_probability for r in probable_matches(customers.repartition(4)).collect()}
    assert planted <= set(found) and all(0.5 < p <= 1 for p in found.values())
    wrong = {(a, b): (p, people[a], people[b]) for (a, b), p in found.items() if (a, b) not in planted}
    assert len(wrong) <= 2, wrong
    for a, b in found:
        far = [x is not None and y is not None and edits(str(x).lower(), str(y).lower()) > 3 for x, y in zip(people[a], people[b])]
        assert sum(far) < 2


@pytest.mark.parametrize("n", [0, 1, 2])
def test_tiny_tables(spark, n):
    row = ("Ada", "Lovel", "1 Test Road", dt.date(1980, 1, 2), None, None)
    found = probable_matches(spark.createDataFrame([(i, *row) for i in range(n)], SCHEMA)).collect()
    assert [(r.customer_id_a, r.customer_id_b) for r in found] == ([(0, 1)] if n == 2 else [])
