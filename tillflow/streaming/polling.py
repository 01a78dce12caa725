"""Poll the dashboard at a fixed interval while the streaming jobs run."""

from __future__ import annotations

import time
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor, wait
from datetime import date
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.schemas import DOUBLE, BOOLEAN, INT, STRING, build_struct
from tillflow.serving import responses
from tillflow.serving.dashboard import BREAKDOWNS, Dashboard
from tillflow.streaming.job import drain

POLL_SECONDS = 5.0
POLL_SCHEMA = build_struct(
    poll=INT, caught_up=BOOLEAN, panel=STRING, name=STRING, value=DOUBLE
)


def fetch_panel_metrics(
    dashboard: Dashboard, day: date, item_name: str
) -> list[tuple[str, str, float]]:
    """Return the few dozen metrics for one dashboard refresh as (panel, name, value) tuples."""
    active_devices = responses.active_devices(dashboard, day)
    page = responses.order_lines(dashboard, day, item_name)
    metrics = {
        "active_devices": {
            "total": active_devices["dauTotal"],
            **active_devices["dauTd"],
        },
        "order_lines": {"total": page["total"], "shown": len(page["detail"])},
    }
    for breakdown in BREAKDOWNS:
        groups = responses.spend(dashboard, day, item_name, breakdown)
        metrics[f"spend_by_{breakdown}"] = {
            group["name"]: group["value"] for group in groups
        }
    return [
        (panel, name, float(value))
        for panel, values in metrics.items()
        for name, value in values.items()
    ]


def poll_until_drained(
    dashboard: Dashboard,
    queries: Sequence[StreamingQuery],
    day: date,
    item_name: str,
    interval_seconds: float = POLL_SECONDS,
) -> DataFrame:
    """Poll the dashboard until `queries`, ordered upstream first, have processed all their input.

    Returns the metrics from every poll. The last poll, marked `caught_up`, reflects all the input.
    """

    def drain_all() -> None:
        for query in queries:
            drain(query)

    pool = ThreadPoolExecutor(1)
    drain_future = pool.submit(drain_all)
    pool.shutdown(wait=False)

    rows = []
    for poll_number in count(1):
        next_poll_at, caught_up = (
            time.monotonic() + interval_seconds,
            drain_future.done(),
        )
        if caught_up:
            drain_future.result()
        rows += [
            (poll_number, caught_up, *metric)
            for metric in fetch_panel_metrics(dashboard, day, item_name)
        ]
        if caught_up:
            break
        wait([drain_future], timeout=max(0.0, next_poll_at - time.monotonic()))
    return dashboard.spark.createDataFrame(
        pa.table(list(zip(*rows)), names=POLL_SCHEMA.names), POLL_SCHEMA
    )
