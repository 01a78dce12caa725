"""Tests that extreme amounts, timestamps and history lengths lose no data, on synthetic records."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import (
    timestamp_at,
    create_input_df,
    millis_at,
    time_string_at,
    collect_tuples,
)
from tillflow.models import forecast, page_flow
from tillflow.plans import live, quality, sales
from tillflow.streaming.live_counts import (
    ErrorRates,
    HotItems,
    TopicThroughput,
    TrafficWindows,
)

START_NANOS = millis_at() * 1_000_000


def send_orders(shop, *orders):
    base_rows = [
        {"id": n, "create_time": time_string_at(days=6)} for n in range(len(orders))
    ]
    for row, (user_id, amount) in zip(base_rows, orders):
        shop.send("order_info", {**row, "user_id": user_id, "total_amount": amount})
        shop.send(
            "order_detail",
            {
                **row,
                "order_id": row["id"],
                "sku_id": user_id,
                "split_total_amount": amount / 2,
            },
        )


@pytest.mark.parametrize("huge", [1e15, 1e22, 1e300])
def test_aggregates_include_very_large_finite_amounts(spark, shop, huge):
    send_orders(shop, (1, huge), (2, 0.5))
    shop.send("sku_info", {"id": 1, "brand": "dear"}, {"id": 2, "brand": "cheap"})
    assert (
        collect_tuples(sales.order_totals(spark, shop.data_dir), "order_amount")
        == [(huge + 0.5,)] * 3
    )
    assert (
        collect_tuples(sales.user_totals(spark, shop.data_dir), "pct")
        == [((huge + 0.5) / 2,)] * 3
    )
    assert collect_tuples(sales.top_brands(spark, shop.data_dir))[:2] == [
        (1, 1, "dear", huge / 2),
        (1, 2, "cheap", 0.25),
    ]
    assert collect_tuples(
        live.stream_province_revenue(spark, shop.data_dir), "amount"
    ) == [(huge + 0.5,)]
    discrepancies = collect_tuples(
        quality.order_amount_reconciliation(spark, shop.data_dir),
        "order_id",
        "total_gap",
    )
    assert discrepancies == [
        (0, 50 * int(huge) if 50 * huge < 2**63 else None),
        (1, 25),
    ]


def test_ranks_buyers_by_total_spend(spark, shop):
    send_orders(shop, (1, 6e14), (1, 6e14), (2, 5.0), (3, 5.004), (4, 1e30))
    ranks = collect_tuples(
        sales.buyer_profile(spark, shop.data_dir), "spend_rank", "user_id", "amount"
    )
    assert ranks == [(1, 4, 1e30), (2, 1, 1.2e15), (3, 2, 5.0), (3, 3, 5.004)]


def test_counts_view_with_nanosecond_timestamp_in_four_windows(spark, shop):
    shop.send(
        "page_log",
        *({"mid": "m", "ts": ts} for ts in (millis_at(), START_NANOS, -(2**63))),
    )
    job = TrafficWindows(spark, shop["page_log"], *shop.locations).catch_up()
    assert job.result().agg(F.sum("pv")).first()[0] == 8
    assert collect_tuples(job.quarantine.read(), "seq", "reason") == [
        (3, "remote_time")
    ]


def test_date_based_jobs_quarantine_out_of_range_timestamps(spark, shop, tmp_path):
    timestamps = millis_at(), START_NANOS
    shop.send(
        "page_log",
        *({"page_id": "good_detail", "page_item": "1", "ts": ts} for ts in timestamps),
    )
    shop.send("app_log", *({"payload": json.dumps({"ts": ts})} for ts in timestamps))
    hot_items_job = HotItems(spark, shop["page_log"], shop["sku_info"], *shop.locations)
    error_rates_job = ErrorRates(
        spark, shop["app_log"], f"{tmp_path}/rates", f"{tmp_path}/position"
    )
    for job in (hot_items_job, error_rates_job):
        assert collect_tuples(job.catch_up().result(), "dt") == [(date(2025, 3, 1),)]
        ((payload,),) = collect_tuples(job.quarantine.read(), "payload")
        assert json.loads(payload)["ts"] == START_NANOS


def test_throughput_counts_arbitrarily_late_records(spark, shop):
    job = TopicThroughput(spark, shop["db_changes"], *shop.locations)
    for days in (0, 400, 401, 0):
        shop.send("db_changes", {"arrived_at": timestamp_at(days=days)})
        job.catch_up()
    assert collect_tuples(job.result(), "window_start", "records")[0] == (
        millis_at(),
        2,
    )


def test_forecast_uses_history_older_than_four_weeks(spark, tmp_path):
    timestamps = [millis_at(days=-7, hours=9)] * 10 + [
        millis_at(days=-35, hours=20)
    ] * 20
    views_df = create_input_df(
        spark, "page_log", [{"channel": "web", "ts": ts} for ts in timestamps]
    )
    forecast_df = forecast.forecast_traffic(
        views_df, date(2025, 3, 1), str(tmp_path), half_life_weeks=4
    )
    first_day = dict(
        collect_tuples(forecast_df.filter("dt = '2025-03-01'"), "hr", "forecast")
    )
    assert first_day["20"] == pytest.approx(first_day["09"])
    assert first_day["20"] > 10 * first_day["03"]


def test_many_rare_pages_do_not_affect_other_payment_probabilities(spark):
    page_paths = [
        ["home", "cart", "payment"],
        ["home"],
        *([f"junk {n}"] for n in range(2_001)),
    ]
    page_paths += [
        [f"landing {n}", "home", "cart", "payment"][: 2 + 2 * (n % 2)]
        for n in range(1_500)
    ]
    views = [
        {"mid": str(device_id), "ts": 1, "last_page_id": "", "page_id": page}
        for device_id, page_path in enumerate(page_paths)
        for page in page_path
    ]
    probabilities = collect_tuples(
        page_flow.compute_payment_probabilities(
            create_input_df(spark, "page_log", views)
        ),
        "page_id",
        "chance",
    )
    assert len(probabilities) == 3_504
    expected = {"home": 0.5, "landing": 0.5, "junk": 0, "cart": 1, "payment": 1}
    assert {
        (page.split()[0], probability) for page, probability in probabilities
    } == set(expected.items())
