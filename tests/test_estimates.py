"""Approximate, sampled and fitted results checked against brute force."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from waybill.operators import approx, models
from waybill.operators.lifecycle import order_lifecycle
from waybill.sources.tables import read_tables


@pytest.fixture(scope="module")
def life(spark, sf01):
    df = order_lifecycle(read_tables(spark, sf01)).cache()
    yield df
    df.unpersist()


def test_approx_distinct_within_error(spark, sf01):
    events = read_tables(spark, sf01).stage_events
    got = approx.approx_daily_distinct_shipments(events)
    exact = events.where(F.col("event_ts").isNotNull()).groupBy(
        F.col("event_ts").cast("date").alias("event_date")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("shipment_id").alias("d"))
    for r in got.join(exact, "event_date").collect():
        assert r.events == r.n
        assert abs(r.approx_shipments - r.d) <= (1 if r.d < 20 else 0.05 * r.d)


def _check_rank(values, value, q):
    values = np.sort(np.array(values))
    n = len(values)
    lo = np.searchsorted(values, value, side="left")
    hi = np.searchsorted(values, value, side="right")
    # Some position among equal values lies within q*n +/- 0.01*n.
    return lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n


def test_transit_quantiles_rank_error(life):
    got = approx.approx_transit_quantiles_by_lane(life).collect()
    values = {}
    for r in life.where("transit_days is not null").select("lane_id", "transit_days").collect():
        values.setdefault(r.lane_id, []).append(r.transit_days)
    for r in got:
        v = values[r.lane_id]
        assert r.shipments == len(v)
        for q, x in ((0.5, r.p50_transit_days), (0.9, r.p90_transit_days), (0.95, r.p95_transit_days)):
            assert _check_rank(v, x, q)


def test_dwell_quantiles_rank_error(life):
    got = approx.approx_dwell_quantiles_by_warehouse(life).collect()
    values = {}
    for r in life.where("warehouse_dwell_hours is not null").select(
            "warehouse_id", "warehouse_dwell_hours").collect():
        values.setdefault(r.warehouse_id, []).append(r.warehouse_dwell_hours)
    for r in got:
        assert _check_rank(values[r.warehouse_id], r.p50_dwell_hours, 0.5)
        assert _check_rank(values[r.warehouse_id], r.p90_dwell_hours, 0.9)


def test_sampled_otd_bounds(spark, sf01, life):
    f = 0.2
    got = approx.sampled_carrier_otd(read_tables(spark, sf01), fraction=f, seed=7).collect()
    totals = {r.carrier_id: (r.n, r.ok) for r in life.where("carrier_id is not null").groupBy(
        "carrier_id").agg(F.count(F.lit(1)).alias("n"), F.avg("on_time_flag").alias("ok")).collect()}
    for r in got:
        n, rate = totals[r.carrier_id]
        assert abs(r.sampled - f * n) <= 4 * np.sqrt(n * f * (1 - f))
        if r.sampled >= 400:
            assert abs(100 * rate - r.est_otd_pct) <= 2 * r.margin_pct


def test_delay_decomposition_matches_row_level_least_squares(life):
    got = models.delay_effect_decomposition(life).collect()
    rows = life.where("carrier_id is not null and transit_days is not null").select(
        "carrier_id", "lane_id", "transit_days").collect()
    carriers = sorted({r.carrier_id for r in rows})
    lanes = sorted({r.lane_id for r in rows})
    x = np.zeros((len(rows), 1 + len(carriers) + len(lanes)))
    y = np.array([r.transit_days for r in rows])
    for i, r in enumerate(rows):
        x[i, 0] = 1
        x[i, 1 + carriers.index(r.carrier_id)] = 1
        x[i, 1 + len(carriers) + lanes.index(r.lane_id)] = 1
    # Brute force: constrained least squares over individual rows, with the
    # weighted zero-mean constraints appended as heavily weighted equations.
    nc = np.array([sum(r.carrier_id == c for r in rows) for c in carriers])
    nl = np.array([sum(r.lane_id == ln for r in rows) for ln in lanes])
    c1 = np.concatenate([[0], nc, np.zeros(len(lanes))]) * 1e3
    c2 = np.concatenate([[0], np.zeros(len(carriers)), nl]) * 1e3
    beta, *_ = np.linalg.lstsq(np.vstack([x, c1, c2]), np.concatenate([y, [0, 0]]), rcond=None)
    want = {("overall", None): beta[0]}
    want.update({("carrier", c): beta[1 + i] for i, c in enumerate(carriers)})
    want.update({("lane", ln): beta[1 + len(carriers) + i] for i, ln in enumerate(lanes)})
    assert len(got) == len(want)
    for r in got:
        exact = want[(r.factor, r.level)]
        assert abs(r.effect_days - exact) <= max(1e-6, 1e-3 * abs(exact)) + 1e-5


def test_late_risk_beats_carrier_rate_baseline(life):
    train, test = models.split_by_cutoff(life)
    test = test.where("on_time_flag in (0, 1)")
    scored = models.score_late_risk(models.train_late_risk(train), test)
    rates = train.where("on_time_flag in (0,1)").groupBy("carrier_id").agg(
        (1 - F.avg("on_time_flag")).alias("r"))
    overall = train.where("on_time_flag in (0,1)").agg(1 - F.avg("on_time_flag")).first()[0]
    rows = (test.select("shipment_id", "carrier_id", (1 - F.col("on_time_flag")).alias("y"))
            .join(scored, "shipment_id").join(rates, "carrier_id", "left")
            .withColumn("b", F.coalesce("r", F.lit(overall)))).collect()
    assert len(rows) == test.count()

    def loss(p, y):
        p = min(max(p, 0.001), 0.999)
        return -(y * np.log(p) + (1 - y) * np.log(1 - p))

    model_loss = np.mean([loss(r.late_probability, r.y) for r in rows])
    base_loss = np.mean([loss(r.b, r.y) for r in rows])
    assert model_loss <= base_loss + 0.01


def test_transit_model_beats_pair_mean_baseline(life):
    train, test = models.split_by_cutoff(life)
    test = test.where("transit_days is not null")
    pred = models.score_transit_model(models.train_transit_model(train), test)
    tr = train.where("transit_days is not null")
    pair = tr.groupBy("lane_id", "carrier_id").agg(F.avg("transit_days").alias("pm"))
    lane = tr.groupBy("lane_id").agg(F.avg("transit_days").alias("lm"))
    overall = tr.agg(F.avg("transit_days")).first()[0]
    rows = (test.select("shipment_id", "lane_id", "carrier_id", "transit_days")
            .join(pred, "shipment_id")
            .join(pair, (test.lane_id == pair.lane_id) & test.carrier_id.eqNullSafe(pair.carrier_id), "left")
            .drop(pair.lane_id).drop(pair.carrier_id)
            .join(lane, "lane_id", "left")
            .withColumn("b", F.coalesce("pm", "lm", F.lit(overall)))).collect()
    model = np.sqrt(np.mean([(r.predicted_transit_days - r.transit_days) ** 2 for r in rows]))
    base = np.sqrt(np.mean([(r.b - r.transit_days) ** 2 for r in rows]))
    assert model <= 1.02 * base
