"""Test groups, channel comparison and segment moves against plain versions over the same fact."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from conftest import data_dir
from orderlife.operators import fact as fact_ops, rfm
from orderlife.operators.campaigns import campaign_test_groups, channel_reallocation_value
from orderlife.operators.value import kpi_summary
from orderlife.plans import jobs


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def fact(spark, request):
    return jobs.build_fact_customer_orders(spark, data_dir(request.param))


def test_each_stratum_holds_back_its_share(spark):
    made = [(i, "win_back" if i % 3 else "nurture", (None, "", "Email")[i % 7 % 3]) for i in range(3_000)] + [(9_000, "nurture", "Rare")]
    audience = spark.createDataFrame(made, "customer_id long, campaign string, acquisition_channel string")
    groups = campaign_test_groups(audience).collect()
    assert sorted(tuple(row)[:3] for row in groups) == sorted(made)
    sizes, controls = Counter(tuple(row)[1:3] for row in groups), Counter(tuple(row)[1:3] for row in groups if row.test_group == "control")
    assert {s: controls[s] for s in sizes} == {s: int((n * Decimal("0.10")).quantize(Decimal(1), ROUND_HALF_UP)) for s, n in sizes.items()}
    assert set(campaign_test_groups(audience.repartition(5, "customer_id")).collect()) == set(groups)
    assert set(campaign_test_groups(audience, seed=1).collect()) != set(groups)


def test_channels_against_their_mix(fact):
    customers = fact_ops.customer_rows(fact).collect()
    groups = defaultdict(list)
    for row in customers:
        groups[row.cohort_month, row.first_order_category].append(row.customer_total_orders == 1)
    gap = float(kpi_summary(fact).first().ltv_gap)
    found = {row.acquisition_channel: row for row in channel_reallocation_value(fact).collect()}
    assert set(found) == {row.acquisition_channel for row in customers}
    for channel, row in found.items():
        own = [c for c in customers if c.acquisition_channel == channel]
        ones = sum(c.customer_total_orders == 1 for c in own)
        expected = sum(sum(g) / len(g) for c in own for g in [groups[c.cohort_month, c.first_order_category]])
        assert (row.customers, row.one_and_done_customers) == (len(own), ones)
        assert row.expected_one_and_done == pytest.approx(expected) and row.ratio == pytest.approx(ones / expected if expected else None)
        assert row.excess_cost == pytest.approx((ones - expected) * gap, abs=0.01)


def test_segment_moves_equal_scores_at_each_quarter_end(spark, fact):
    moves = rfm.segment_migration(fact).collect()
    rows = fact.where("order_date IS NOT NULL").select("customer_id", "order_id", "order_date", "net_revenue").collect()
    ends = sorted({row.quarter_end for row in moves})
    assert ends[0] >= min(r.order_date for r in rows) > ends[0] - timedelta(days=92) and ends[-1] >= max(r.order_date for r in rows)
    expected, before = Counter(), {}
    for end in ends:
        past = defaultdict(list)
        for row in rows:
            if row.order_date <= end:
                past[row.customer_id].append(row)
        keys = [
            lambda c: (max(r.order_date for r in past[c]), c), lambda c: (len(past[c]), c), lambda c: (sum(r.net_revenue for r in past[c]), c),
        ]
        size, larger = divmod(len(past), 4)
        tiles = [tile for tile in range(1, 5) for _ in range(size + (tile <= larger))]
        scores = [dict(zip(sorted(past, key=key), tiles)) for key in keys]
        now = {c: _segment(*[score[c] for score in scores]) for c in past}
        expected.update((end, before.get(c), segment) for c, segment in now.items())
        before = now
    assert {tuple(row)[:3]: row.customers for row in moves} == dict(expected)
    assert rfm.segment_migration(fact.limit(0)).count() == 0


def _segment(r, f, m):
    if r == f == m == 4:
        return "Champion"
    if min(r, f, m) >= 3:
        return "Loyal"
    if r <= 2 and f >= 3:
        return "At Risk"
    return "Lost" if r == 1 and f <= 2 and m <= 2 else "Potential"
