"""Hand-computed cases of matching, visits, funnels, sets, centrality, segments and travel."""

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.fixtures import transactions, ts
from txlens.operators import baskets, buyers, matching, rollups, visits
from txlens.plans import catalog

EVENTS = "event_id long, ts timestamp_ntz, user_id long, event_type string"


def bought(spark, rows):
    """(user, product, time, amount, region, city, status) as transactions."""
    return transactions(spark, [(u, p, "c", ts(at), amount, region, city, status) for u, p, at, amount, region, city, status in rows])


def test_the_nearest_record_within_a_day_matches(spark):
    reference = bought(
        spark,
        [
            (1, 1, "2025-01-02 12:00:00", 5.0, "r", "c", "Success"),
            (1, 1, "2025-01-02 12:00:00", 5.0, "r", "c", "Success"),
            (1, 1, "2025-01-02 14:00:00", 5.0, "r", "c", "Success"),
            (1, 1, "2025-01-02 13:30:00", 5.01, "r", "c", "Success"),
            (None, 1, "2025-01-02 13:00:00", 5.0, "r", "c", "Success"),
        ],
    )
    cases = [
        (1, "2025-01-02 13:00:00", -3600.0),  # two are equally near: the earlier
        (1, "2025-01-02 13:00:01", 3599.0),
        (1, "2025-01-02 12:00:00", 0.0),
        (1, "2025-01-03 14:00:00", -86400.0),  # exactly a day
        (1, "2025-01-03 14:00:01", None),
        (1, "2025-01-01 12:00:00", 86400.0),
        (1, "2025-01-01 11:59:59", None),
        (2, "2025-01-02 12:00:00", None),
        (None, "2025-01-02 13:00:00", None),
    ]
    rows = bought(spark, [(user, 1, at, 5.0, str(i), "c", "Success") for i, (user, at, _) in enumerate(cases)])
    found = matching.nearest_matches(rows, reference).collect()
    assert {int(row.region): row.seconds_apart for row in found} == {i: apart for i, (*_, apart) in enumerate(cases)}


def test_visits_end_after_exactly_thirty_minutes(spark):
    times = ["10:00:00", "10:29:59.999999", "10:59:59.999999", "11:10:00", "23:50:00"]
    rows = [(i, dt.datetime.fromisoformat(f"2025-01-01 {at}"), 1, "purchase" if i == 2 else None) for i, at in enumerate(times)]
    rows += [(5, dt.datetime(2025, 1, 2, 0, 10), 1, "view"), (5, dt.datetime(2025, 1, 2, 0, 15), 1, "view")]
    rows += [rows[2], (7, None, 1, "view"), (8, dt.datetime(2025, 1, 1), None, "view")]
    found = visits.sessions(spark.createDataFrame(rows, EVENTS)).orderBy("session_start").collect()
    assert [(str(row.session_start)[11:], str(row.session_end)[11:], row.events, row.purchases) for row in found] == [
        ("10:00:00", "10:29:59.999999", 2, 0),
        ("10:59:59.999999", "11:10:00", 2, 1),
        ("23:50:00", "00:15:00", 2, 0),
    ]


def test_steps_must_come_later_and_within_a_day(spark):
    ways = {
        1: [("view", 0), ("click", 1), ("purchase", 24)],
        2: [("view", 0), ("click", 1), ("purchase", 24.01)],
        3: [("view", 0), ("click", 0), ("purchase", 1)],
        4: [("view", 0), ("view", 30), ("click", 31), ("purchase", 32), ("purchase", 33)],
        5: [("click", 1), ("purchase", 2)],
        6: [("view", None)],
        7: [("view", 0), ("click", 24.01)],
        # The view and the purchase lie in different stretches of time.
        8: [("view", 9 * 24 + h) for h in range(24)] + [("click", 241), ("purchase", 242)],
    }
    start = dt.datetime(2024, 12, 29)
    rows = [
        (1, None if hours is None else start + dt.timedelta(hours=hours), user, kind)
        for user, way in ways.items()
        for kind, hours in way
    ]
    found = {row.user_id: row for row in visits.funnel(spark.createDataFrame(rows, EVENTS)).collect()}
    assert {user: row.steps_reached for user, row in found.items()} == {1: 3, 2: 2, 3: 1, 4: 3, 5: 0, 6: 0, 7: 1, 8: 3}
    assert found[4].purchased_at == start + dt.timedelta(hours=32)


def test_only_sets_with_enough_buyers_are_returned(spark):
    owners = {(1, 2, 3): 4, (1, 2, 3, 4): 6, (5,): 3}
    rows, user = [], 0
    for products, count in owners.items():
        for _ in range(count):
            user += 1
            rows += [(user, product, "2025-01-01", 1.0, "r", "c", "Success") for product in products * 2]
    found = baskets.frequent_sets(bought(spark, rows), min_buyers=10).collect()
    assert [(row.products, row.buyers, row.support) for row in found] == [([1, 2, 3], 10, 10 / 13)]
    assert len(baskets.frequent_sets(bought(spark, rows), min_buyers=6).collect()) == 5
    assert baskets.frequent_sets(bought(spark, rows[:0])).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001", "made up"])
def test_centralities_solve_their_equations(spark, data_root, scale):
    # The made-up graph has two parts, one of them a star, whose moves alternate.
    made = [(1, 2, 5), (2, 3, 1), (1, 3, 2), *((10, leaf, 1000) for leaf in range(11, 30))]
    pairs = spark.createDataFrame(made, "product_a int, product_b int, baskets long")
    if scale != "made up":
        pairs = catalog.products_bought_together(spark, f"{data_root}/{scale}")
    found = {row.product_id: row for row in baskets.centrality(pairs).collect()}
    place = {product: i for i, product in enumerate(found)}
    weights = np.zeros((len(place), len(place)))
    for row in pairs.collect():
        a, b = place[row.product_a], place[row.product_b]
        weights[a, b] = weights[b, a] = row.baskets
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * weights / weights.sum(axis=0), np.full(len(place), 0.15 / len(place)))
    for product, row in found.items():
        assert row.centrality == pytest.approx(exact[place[product]], rel=1e-5)
        assert row.neighbours == (weights[place[product]] > 0).sum()
    assert baskets.centrality(pairs.limit(0)).collect() == []


def test_equal_buyers_share_the_better_score(spark):
    days = {1: 1, 2: 1, 3: 1, 4: 5, 5: 9}
    rows = [(user, 1, f"2025-01-0{day}", 2.0, "r", "c", "Success") for user, day in days.items()]
    found = buyers.segments(bought(spark, [*rows, *rows])).collect()
    assert {row.user_id: row.recency_score for row in found} == {1: 3, 2: 3, 3: 3, 4: 4, 5: 5}
    assert {(row.purchases, row.frequency_score, row.spend_score) for row in found} == {(1, 5, 5)}


def test_cities_an_hour_apart_are_suspicious(spark):
    stays = [("A", "10:00:00"), ("B", "11:00:00"), ("C", "12:00:01"), ("A", "12:00:01"), ("A", "12:00:01"), ("C", "15:00:00")]
    rows = [(1, 1, f"2025-01-01 {at}", 1.0, "r", city, "Failed") for city, at in stays]
    found = buyers.impossible_travel(bought(spark, rows)).collect()
    got = Counter((row.city, row.transaction_datetime.strftime("%H:%M:%S"), row.other_cities) for row in found)
    assert got == {("A", "10:00:00", 1): 1, ("B", "11:00:00", 1): 1, ("C", "12:00:01", 1): 1, ("A", "12:00:01", 1): 2}


def test_periods_from_daily_summaries_are_near_the_exact_figures(spark, data_root, scratch):
    valid = catalog.valid_purchases(spark, f"{data_root}/sf0.01").where("transaction_datetime is not null")
    rollups.store_days(valid, scratch)
    groups = defaultdict(list)
    for region, at, user, amount in valid.select("region", F.col("transaction_datetime").cast("string"), "user_id", "purchase_amount").collect():
        day = dt.date.fromisoformat(at[:10])
        for period, start in (("day", day), ("week", day - dt.timedelta(day.weekday())), ("month", day.replace(day=1))):
            groups[region, period, start].append((amount, user))
    found = rollups.report_periods(spark, scratch).collect()
    assert len(found) == len(groups)
    for row in found:
        rows = groups[row.region, row.period, row.period_start]
        amounts, users = sorted(amount for amount, _ in rows), {user for _, user in rows} - {None}
        assert row.transactions == len(rows)
        assert abs(row.buyers - len(users)) <= max(1, 0.05 * len(users))
        for value, share in ((row.median_amount, 0.5), (row.p95_amount, 0.95)):
            wanted, slack = math.ceil(share * len(rows)), max(1, 0.01 * len(rows))
            ranks = [i for i, amount in enumerate(amounts, 1) if amount == value]
            assert ranks and ranks[0] <= wanted + slack and ranks[-1] >= wanted - slack


def test_one_day_is_replaced_without_the_others(spark, scratch):
    first = bought(spark, [(1, 1, "2025-01-06", 1.0, "r", "c", "Success"), (2, 1, "2025-01-07", 2.0, "r", "c", "Success")])
    late = bought(spark, [(2, 1, "2025-01-07", 2.0, "r", "c", "Success"), (1, 1, "2025-01-07", 9.0, "r", "c", "Success")])
    rollups.store_days(first, scratch)
    rollups.store_days(late, scratch)
    week = rollups.report_periods(spark, scratch).where("period = 'week'").first()
    assert (week.transactions, week.buyers, week.median_amount, week.p95_amount) == (3, 2, 2.0, 9.0)
