"""Promotion effect and recommendations against plain Python. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from paylens.operators.neighbours import with_neighbours
from paylens.plans import effects, recommendations, rfm, usage
from paylens.sources.star import load_star
from tests.builders import DEFAULT_SCENARIOS, fact, make_star, rows, ts


def test_neighbours_equal_a_scan(spark):
    draw = random.Random(2)
    # One group holds most rows, one has no wanted row.
    table = [(draw.choice("aaaaab"), draw.randrange(30), n, draw.random() < 0.1) for n in range(400)] + [("c", 1, 1000, False), ("c", 2, 1001, False)]
    df = spark.createDataFrame(table, "key string, size long, id long, wanted boolean")
    found = with_neighbours(df, ["key"], ["size", "id"], F.col("wanted"), F.col("id")).collect()
    assert len(found) == len(table)
    for row in found:
        others = sorted((s, i) for k, s, i, w in table if w and k == row.key and i != row.id)
        assert row.before == max((o for o in others if o < (row.size, row.id)), default=(None, None))[1]
        assert row.after == min((o for o in others if o > (row.size, row.id)), default=(None, None))[1]


def random_payments(draw, customers, count):
    start = ts("2019-06-01 00:00:00")
    made = [fact(n, draw.randrange(customers) ** 2 // customers, str(start + timedelta(hours=draw.randrange(24 * 550))), scenario_id=draw.choice([1, 3, 3, 4, 8, None]),
                 status_id=draw.choice([1, 1, 1, -1, None]), promotion_id=draw.choice(["0", "0 ", None, "P1"])) for n in range(count)]
    made += made[:count // 10]
    return [r for r in made if r[8].year == 2019], [r for r in made if r[8].year == 2020]


def test_matches_are_the_nearest_customers_of_the_month(spark):
    years = random_payments(random.Random(4), 300, 2500)
    paid, known = {r for rows in years for r in rows if r[6] == 1}, {}
    for customer in {r[1] for r in paid}:
        own = [r for r in paid if r[1] == customer]
        power = [r for r in own if r[2] == 3]
        if start := min((r[8] for r in power if r[8].year == 2020), default=None):
            promoted = {r: (r[5] or "0").rstrip() != "0" for r in power}
            known[customer] = (start.month, any(promoted[r] for r in power if r[8] == start), sum(r[8] < start for r in own),
                               any(not promoted[r] and start < r[8] <= start + timedelta(days=90) for r in power))
    pairs = rows(effects.promotion_effect(make_star(spark, *years)))
    assert sorted(p[0] for p in pairs) == sorted(c for c, k in known.items() if k[1])
    for customer, match, earlier, match_earlier, returned, match_returned in pairs:
        month, _, n, back = known[customer]
        others = [abs(k[2] - n) for k in known.values() if k[0] == month and not k[1]]
        assert (earlier, returned) == (n, back) and (match is None) == (not others)
        if others:
            assert known[match] == (month, False, match_earlier, match_returned) and abs(match_earlier - n) == min(others)


def test_the_error_counts_shared_matches_once(spark):
    gains = [(1, 9, True, False), (2, 9, True, False), (3, 8, False, True), (4, 7, False, False), (5, None, True, None)]
    pairs = spark.createDataFrame(gains, "customer_id long, match_id long, returned boolean, match_returned boolean")
    n, effect, error = rows(effects.average_effect(pairs))[0]
    # Deviations from 1/4: 3/2 for the shared match, -5/4 and -1/4 for the others.
    assert (n, effect) == (4, 0.25) and math.isclose(error, math.sqrt(1.5**2 + 1.25**2 + 0.25**2) / 4)
    assert rows(effects.average_effect(pairs.limit(0))) == [(0, None, None)]


def test_no_transactions_give_no_rows(spark):
    star = make_star(spark)
    assert rows(effects.promotion_effect(star)) == rows(recommendations.next_service_recommendations(star)) == rows(rfm.rfm_segment_history(star)) == []


def test_offers_are_unused_services_that_others_use(spark):
    scenarios = [*DEFAULT_SCENARIOS, (9, "Payment", "telco card ", "Telco"), (10, "Payment", "Taxi", "Travel")]
    # Internet goes with Electricity, Water with Telco Card. Taxi is only used after the cutoff.
    before = [fact(n, n, "2020-02-01 10:00:00", scenario_id=s) for n in range(60) for s in ((3, 4) if n % 2 else (9, 5))]
    new = [fact(100, 100, "2020-09-30 23:59:59.999999", scenario_id=3), fact(101, 101, "2020-09-01 10:00:00", scenario_id=1)]
    after = [fact(102, 100, "2020-10-01 00:00:00", scenario_id=4), fact(103, 100, "2020-10-02 00:00:00", scenario_id=10),
             fact(104, 104, "2020-10-02 00:00:00", scenario_id=3), fact(105, 101, "2020-11-01 00:00:00", scenario_id=5, status_id=-1)]
    def offers(*parts):
        found = defaultdict(list)
        for r in sorted(recommendations.next_service_recommendations(make_star(spark, [], [r for p in parts for r in p], scenarios)).collect()):
            found[r.customer_id].append((r.sub_category, r.used_later))
        return found
    found = offers(before, new, after, after)
    assert found[100][0] == ("Internet", True) and found[101][0] == ("Water", False)
    assert {s for s, _ in found[100]} == {"Internet", "Water", "Telco Card"} and {s for s, _ in found[1]} == {"Water", "Telco Card"}
    assert set(found) == {*range(60), 100, 101}
    assert {c: [s for s, _ in o] for c, o in found.items()} == {c: [s for s, _ in o] for c, o in offers(before, new).items()}


def test_offers_do_as_well_as_the_most_used_services(spark, data_root):
    star = load_star(spark, f"{data_root}/sf0.01")
    before, later = defaultdict(set), defaultdict(set)
    for customer, service, time in usage.service_use(star, "sub_category").toLocalIterator():
        (before if time < ts("2020-10-01 00:00:00") else later)[customer].add(service)
    users = defaultdict(int)
    for services in before.values():
        for service in services:
            users[service] += 1
    most_used = sorted(users, key=lambda s: -users[s])
    popular = sum(s in later[c] for c, known in before.items() for s in [s for s in most_used if s not in known][:3])
    found = recommendations.next_service_recommendations(star).collect()
    assert len(found) == sum(min(3, len(users) - len(known)) for known in before.values())
    assert all(r.sub_category not in before[r.customer_id] and r.used_later == (r.sub_category in later[r.customer_id]) for r in found)
    assert sum(r.used_later for r in found) >= 0.9 * popular


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_the_last_month_of_the_history_is_today(spark, data_root, folder):
    star = load_star(spark, f"{data_root}/{folder}")
    last = rfm.rfm_segment_history(star).where("year = 2020 AND month = 12").select("label", "number_of_customers")
    assert sorted(rows(last)) == sorted(rows(rfm.rfm_segment_counts(star)))
