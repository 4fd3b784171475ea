"""Streaming jobs: results over several batches and a restart equal the batch results."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests.oracle import normalise
from waybill.operators.dedupe import dedupe_event_feed, dedupe_orders
from waybill.operators.lifecycle import order_lifecycle
from waybill.operators.marts import mart_kpi_daily
from waybill.operators.watermark import classify_late
from waybill.sources.tables import read_tables


def _arrive(path, order):
    # The file source takes files in modification-time order; give each
    # dropped file a distinct, increasing time so arrival order is exact.
    stamp = 1_700_000_000 + order
    os.utime(path, (stamp, stamp))


def drop_files(src, folder, parts, sort_by=None, first=0, last=None):
    """Write slices of a table as separate Parquet files, one per arrival."""
    table = pq.read_table(src)
    if sort_by:
        table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(first, parts if last is None else last):
        path = f"{folder}/part-{i:03d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        _arrive(path, i)


def same(a, b):
    return normalise([tuple(r) for r in a.collect()]) == normalise([tuple(r) for r in b.collect()])


@pytest.fixture(scope="module")
def t(spark, sf001):
    return read_tables(spark, sf001)


def test_watermark_against_direct_definition(spark):
    h = dt.timedelta(hours=1)
    t0 = dt.datetime(2024, 1, 1)
    # event_id, event_ts, received_ts
    rows = [("a", t0 + 100 * h, t0), ("b", t0, t0 + h), ("c", t0 + 60 * h, t0 + h),
            ("d", t0 + 51 * h, t0 + 2 * h), ("e", t0 + 52 * h, t0 + 2 * h), ("f", None, t0 + 3 * h),
            ("g", t0 + 53 * h, t0 + 90 * h)]
    df = spark.createDataFrame([(i, "S", "PICKED", e, r) for i, e, r in rows],
                               "event_id string, shipment_id string, stage string, "
                               "event_ts timestamp_ntz, received_ts timestamp_ntz")
    got = {r.event_id: (r.watermark_ts, r.is_late) for r in classify_late(df).collect()}
    # Watermark is the greatest earlier-received scan time minus 48 hours.
    assert got["a"] == (None, False)
    assert got["b"] == (t0 + 52 * h, True)
    assert got["c"] == (t0 + 52 * h, False)
    assert got["d"] == (t0 + 52 * h, True)
    assert got["e"][1] is False
    assert got["f"] == (t0 + 52 * h, False)
    assert got["g"] == (t0 + 52 * h, False)
