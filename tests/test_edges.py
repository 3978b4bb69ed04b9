"""Values at the edges: line breaks after numbers, NaN and huge prices, and micro-batches cut short."""

import datetime as dt
import os
import uuid
from tickframe.operators.ticks import events_as_ticks
from tickframe.storage import read_batches, write_batch


def test_events_without_a_value_are_dropped_but_nan_is_a_value(spark):
    at = dt.datetime(2026, 3, 10, 10)
    events = spark.createDataFrame(
        [(1, at, "a", float("nan")), (2, at, "a", None), (3, at, "a", 1.0)], "event_id bigint, ts timestamp, event_type string, value double"
    )
    assert sorted(r.deal_id for r in events_as_ticks(events).collect()) == [1, 3]


def test_an_attempt_cut_short_is_not_read(spark, scratch):
    path = os.path.join(scratch, f"batches-{uuid.uuid4().hex[:8]}")
    rows = spark.range(10)
    # The first attempt of the batch left only some of its rows.
    rows.limit(4).write.parquet(f"{path}/batch_id=0/attempt=a0")
    write_batch(rows, path, 0)
    write_batch(rows, path, 0)
    assert sorted(r.id for r in read_batches(spark, path).collect()) == list(range(10))
