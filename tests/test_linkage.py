"""Record linkage on people made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from strata.plans.linkage import CLOSE, DIFFERENT, EQUAL, MISSING, duplicate_records, learn_weights

SCHEMA = "record_id string, first_name string, last_name string, gender string, birthdate date, country string"


def test_misspelt_people_are_found(spark):
    pick = random.Random(2)

    def name(size):
        return "".join(pick.choice("abdeiklmnorstu") for _ in range(size)).title()

    firsts, lasts = [name(6) for _ in range(60)], [name(8) for _ in range(400)]
    people = [
        (f"p{i:04}", pick.choice(firsts), pick.choice(lasts), pick.choice(["Female", "Male", "n/a"]), dt.date(1940, 1, 1) + dt.timedelta(pick.randrange(25_000)), pick.choice(["France", "Peru", "n/a", None]))
        for i in range(3000)
    ]
    again = []
    for i, (record, first, last, gender, born, country) in enumerate(people[:150]):
        again.append([(first, last[:3] + last[4:], born), (first[0], last, born), (first, last, None)][i % 3])
        again[-1] = ("q" + record[1:], again[-1][0], again[-1][1], gender, again[-1][2], country)
    empty = [("z1", None, None, None, None, None), ("z2", None, None, None, None, None)]
    pairs = {(r.record_a, r.record_b) for r in duplicate_records(spark.createDataFrame(people + again + empty, SCHEMA).repartition(4)).collect()}
    planted = {(p[0], q[0]) for p, q in zip(people, again)}
    # Without a birth date, gender and country must be known to tell people of one name apart.
    certain = {(p[0], q[0]) for i, (p, q) in enumerate(zip(people, again)) if i % 3 != 2 or (p[3] != "n/a" and p[5] in ("France", "Peru"))}
    assert len(pairs & certain) >= 0.95 * len(certain)
    assert len(pairs & planted) >= 0.95 * len(pairs)


def test_learned_shares_recover_the_true_ones():
    """10,000 records with 500 duplicates that misspell one first name in five."""
    strangers = {(DIFFERENT,) * 5: 99_000, (EQUAL, DIFFERENT, DIFFERENT, DIFFERENT, DIFFERENT): 1_000}
    pairs = {(EQUAL, EQUAL, EQUAL, EQUAL, MISSING): 400, (CLOSE, EQUAL, EQUAL, EQUAL, MISSING): 100, (EQUAL, DIFFERENT, DIFFERENT, DIFFERENT, DIFFERENT): 300}
    odds, m, u = learn_weights(pairs, strangers, 10_000)
    assert odds == pytest.approx(500 / (10_000 * 9_999 / 2), rel=0.02)
    assert m[0][:2] == pytest.approx([0.8, 0.2], rel=0.02)
    assert u[0][EQUAL] == pytest.approx(0.01)


def test_no_records(spark):
    assert duplicate_records(spark.createDataFrame([], SCHEMA)).count() == 0
