"""Shifts in transit time against all possible cuts, and a planted shift."""

import datetime as dt
import random
from fractions import Fraction
from itertools import combinations
from math import log

from tests.builders import at
from waybill.operators.change_points import best_periods, lane_change_points

LIFE = "lane_id string, shipped_ts timestamp_ntz, delivered_ts timestamp_ntz"


def all_cuts(days, penalty):
    """The best periods by trying every way to cut the days."""
    values = [v for day in days for v in day]

    def squares(rows):
        return sum(v * v for v in rows) - Fraction(sum(rows) ** 2, len(rows))

    price = penalty * float(squares(values)) / len(values) * log(len(values))
    if not price:
        return [0] * len(days)
    found = []
    for n in range(len(days)):
        for cuts in combinations(range(1, len(days)), n):
            edges = (0, *cuts, len(days))
            cost = sum(squares([v for day in days[a:b] for v in day]) for a, b in zip(edges, edges[1:]))
            found.append((round(float(cost) + n * price, 6), n, cuts))
    cuts = min(found)[2]
    return [sum(c <= day for c in cuts) for day in range(len(days))]


def sums(days):
    return [len(d) for d in days], [sum(d) for d in days], [sum(v * v for v in d) for d in days]


def test_periods_equal_the_best_of_all_cuts():
    draw = random.Random(5)
    shifted = 0
    for _ in range(300):
        days = [[draw.choice((1, 2, 9)) for _ in range(draw.randint(1, 3))] for _ in range(draw.randint(1, 7))]
        penalty = draw.choice((0.1, 0.5, 1.0))
        expected = all_cuts(days, penalty)
        assert best_periods(*sums(days), penalty) == expected, days
        assert best_periods(*sums([[v + 10**12 for v in d] for d in days]), penalty) == expected
        shifted += max(expected) > 0
    assert shifted > 50


def test_equal_costs_go_to_earlier_cuts():
    assert best_periods(*sums([[0], [5], [0]]), 0.0) == [0, 1, 2]
    assert best_periods(*sums([[0], [5], [10]]), 1.0) == all_cuts([[0], [5], [10]], 1.0) == [0, 1, 1]


def test_a_planted_shift_is_dated(spark):
    draw, rows = random.Random(6), []
    for day in range(60):  # made-up journeys: lane A slows down by two days from day 40 on
        for lane, hours in (("A", 48 if day < 40 else 96), ("B", 72)):
            rows += [(lane, at(24 * day + k), at(24 * day + k + hours + draw.randint(-6, 6))) for k in range(4)]
    rows += [("C", at(0), at(36)), ("C", at(48), at(84)), ("D", at(5), None)]
    got = lane_change_points(spark.createDataFrame(rows, LIFE)).orderBy("lane_id", "from_date").collect()
    assert [(r.lane_id, r.from_date, r.to_date, r.shipments) for r in got] == [
        ("A", dt.date(2024, 1, 1), dt.date(2024, 2, 9), 160), ("A", dt.date(2024, 2, 10), dt.date(2024, 2, 29), 80),
        ("B", dt.date(2024, 1, 1), dt.date(2024, 2, 29), 240), ("C", dt.date(2024, 1, 1), dt.date(2024, 1, 3), 2)]
    assert got[0].shift_days is None and abs(got[1].shift_days - 2) < 0.2
    assert got[3].avg_transit_days == 1.5
    assert lane_change_points(spark.createDataFrame([], LIFE)).count() == 0
