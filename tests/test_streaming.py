"""Stream jobs: batch equivalence, restart without loss or repeats, watermark eviction."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farebox.operators.sessions import sessionize
from tests.compare import _norm


def _rows(df):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def hit_table(spark, folder, seconds, first_offset=0):
    """Append made-up hit messages at these seconds after a fixed minute to a topic folder."""
    base = dt.datetime(2020, 3, 1, 0, 0, 0)
    rows = [(first_offset + i, base, json.dumps(
        {"test_data": 1, "event_timestamp": (base.timestamp() + s) * 1000 + 0.5}))
        for i, s in enumerate(seconds)]
    (spark.createDataFrame(rows, "msg_offset bigint, published_at timestamp, value string")
     .repartition(1).write.mode("append").parquet(f"{folder}/hit_messages.parquet"))
    return base


def test_two_phase_sessions_equal_a_sequential_scan(spark):
    import random
    rng = random.Random(7)
    base = dt.datetime(2020, 3, 1, 0, 0, 0)
    rows = []
    for key in range(3):
        t = base
        for _ in range(300):
            # gaps around the 5-minute limit, crossing hour boundaries often
            t += dt.timedelta(seconds=rng.choice([30, 299, 300, 301, 900, 3599]))
            rows.append((key, t))
            if rng.random() < 0.1:
                rows.append((key, t))
    df = spark.createDataFrame(rows, "k int, t timestamp")
    got = sorted((r.k, r.session_start, r.session_end, r.num_events)
                 for r in sessionize(df, ["k"], "t", "5 minutes").collect())
    expected = []
    for key in range(3):
        times = sorted(t for k, t in rows if k == key)
        start, last, n = times[0], times[0], 1
        for t in times[1:]:
            if t - last > dt.timedelta(minutes=5):
                expected.append((key, start, last + dt.timedelta(minutes=5), n))
                start, n = t, 0
            last, n = t, n + 1
        expected.append((key, start, last + dt.timedelta(minutes=5), n))
    assert got == sorted(expected)


def ride(offset, pickup="2020-03-01 10:15:00", location="74", amount="5.50"):
    value = (f'{{"lpep_pickup_datetime": "{pickup}", "PULocationID": "{location}", '
             f'"DOLocationID": "75.0", "total_amount": "{amount}"}}')
    return (offset, dt.datetime(2020, 3, 1), value)
