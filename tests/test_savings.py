"""Penalty savings, routing and subtotals, by hand and by their laws."""

from decimal import Decimal

import pytest

from tests.builders import at
from waybill.operators.lifecycle import order_lifecycle
from waybill.operators.marts import mart_warehouse_performance
from waybill.operators.warehouse_charts import USUAL, WORST, warehouse_charts
from waybill.sources.tables import read_tables


@pytest.fixture(scope="module")
def life(spark, sf001):
    return order_lifecycle(read_tables(spark, sf001)).persist()


def test_charts_mark_the_worst_and_agree_with_the_mart(life):
    mart = {r.warehouse_id: r for r in mart_warehouse_performance(life).collect()}
    by_metric = {}
    for r in warehouse_charts(life).collect():
        assert r.value == mart[r.warehouse_id][r.metric]
        by_metric.setdefault(r.metric, []).append(r)
    assert {m: sum(r.colour == WORST for r in rows) for m, rows in by_metric.items()} == {
        "avg_dwell_hours": 1, "on_time_pct": 1, "avg_total_fulfilment_days": 1, "total_penalty_paid": 2}
    for metric, rows in by_metric.items():
        sign = -1 if metric == "on_time_pct" else 1
        worst = min(sign * r.value for r in rows if r.colour == WORST)
        assert worst >= max(sign * r.value for r in rows if r.colour == USUAL)
        assert len({r.fleet_value for r in rows}) == 1
        assert all((r.gap_pct is None) == (metric == "total_penalty_paid") for r in rows)
    dwell = life.selectExpr("avg(timestampdiff(SECOND, ordered_ts, shipped_ts)) / 3600 AS h").first()["h"]
    assert abs(by_metric["avg_dwell_hours"][0].fleet_value - dwell) <= 0.005001
