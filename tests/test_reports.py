"""End-to-end tests of the period reports, from raw topics to the CLI, against hand-computed rows.

The reporting period is 1-2 March. All shop, visitor and order data is synthetic.
"""

import json
from datetime import date

import pytest

from tests.support import (
    Shop,
    change,
    millis_at,
    run_checks_concurrently,
    time_string_at,
    collect_tuples,
)
from tillflow.cli import main
from tillflow.functions.labels import FUNNEL_STEP_LABELS, NOT_PAYING, OTHER, PAYING
from tillflow.serving.reports import REPORTS, StoredReports

FIRST, LAST = date(2025, 3, 1), date(2025, 3, 2)

# Device, user, channel, is_new, minutes from the period's start, page and previous page.
VIEWS = [
    # This session begins before the period. Its last two views count, but the session doesn't.
    ("a", "1", "web", "0", -1, "home", None),
    ("a", "1", "web", "0", 0, "good_detail", "home"),
    ("a", "1", "web", "0", 1, "cart", "good_detail"),
    ("a", "1", "web", "0", 600, "home", None),
    # A device's first view starts a session even if it has a previous page.
    ("b", "2", "app", "1", 10, "home", "search"),
    ("b", "2", "app", "1", 11, "good_detail", "home"),
    # This session ends after the period and is counted in full.
    ("c", None, "web", "0", 2_879, "home", None),
    ("c", None, "web", "0", 2_880, "good_detail", "home"),
    ("c", None, "web", "0", 2_881, "payment", "good_detail"),
]

EXPECTED = {
    "pv_trend": [(FIRST, 5), (LAST, 1)],
    "uv_trend": [(FIRST, 2), (LAST, 1)],
    "visit_totals": [(6, 3, 1)],
    "new_vs_returning": [("new", 2, 1, 0.0, 20.0, 2.0), ("old", 4, 2, 50.0, 20.0, 2.0)],
    "channel_pv": [("app", 2, 100 / 3), ("web", 4, 200 / 3)],
    "channel_bounce": [("app", 1, 0, 0.0), ("web", 2, 1, 50.0)],
    "page_paths": [(1, "home", "good_detail", 2), (2, "good_detail", "payment", 1)],
    "conversion_funnel": list(
        zip(range(1, 6), FUNNEL_STEP_LABELS.values(), [2, 2, 1, 0, 0])
    ),
    "paying_share": sorted([(PAYING, 2), (NOT_PAYING, 1)]),
    "user_totals": [(3, 2, 1, 1, 17.5)],
    "order_totals": [(3, 35.0, 2)],
    "top_products": [(1, "kettle", 20.0), (2, "mug", 12.0)],
    "top_brands": [(1, "Acme", 32.0)],
    "category_share": [(1, "cups", 2), (2, "kitchen", 1), (8, OTHER, 1)],
    "orders_by_area": [(None, 1), ("Renamed", 2)],
}


def log(mid, user_id, channel, is_new, minutes, page_id, last_page_id):
    common = {"mid": mid, "uid": user_id, "ch": channel, "is_new": is_new}
    page = {"page_id": page_id, "last_page_id": last_page_id, "during_time": 10}
    return {
        "payload": json.dumps(
            {"common": common, "page": page, "ts": millis_at(minutes=minutes)}
        )
    }


def order(order_id, user_id, province_id, amount, day, change_type="insert"):
    fields = {"user_id": user_id, "province_id": province_id, "total_amount": amount}
    return change(
        "order_info",
        change_type,
        id=order_id,
        create_time=time_string_at(days=day),
        **fields,
    )


def line(detail_id, sku_id, amount, day=0):
    fields = {"sku_id": sku_id, "split_total_amount": amount}
    return change(
        "order_detail", id=detail_id, create_time=time_string_at(days=day), **fields
    )


def options(shop, **tables):
    return [arg for name, table in tables.items() for arg in (f"--{name}", shop[table])]


def catch_up(shop):
    topic_args = options(
        shop, logs="app_log", changes="db_changes", routes="route_config"
    )
    snapshot_args = options(shop, users="user_info", provinces="base_province")
    output_dir, progress_dir = shop.locations
    main(
        [
            "warehouse",
            *topic_args,
            *snapshot_args,
            "--output",
            output_dir,
            "--progress",
            progress_dir,
            "--catch-up",
        ]
    )


def get_stored_reports(spark, shop):
    snapshots = (shop[name] for name in ("user_info", "base_province", "sku_info"))
    return StoredReports(spark, shop.locations[0], *snapshots)


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory):
    shop = Shop(tmp_path_factory.mktemp("reports"))
    for table in (
        "user_info",
        "sku_info",
        "base_province",
        "order_info",
        "order_detail",
    ):
        shop.list_table(table, "fact" if table.startswith("order") else "dim")
    shop.send(
        "user_info",
        {"id": 1},
        {"id": 3},
        {"id": 4, "create_time": time_string_at(days=2)},
    )
    shop.send("base_province", {"id": 1, "name": "North"})
    shop.send(
        "sku_info", {"id": 1, "spu_name": "mug", "brand": "Acme", "category": "cups"}
    )
    shop.send("app_log", *(log(*view) for view in VIEWS))
    shop.send(
        "db_changes",
        change("user_info", id="2", create_time=time_string_at()),
        change("user_info", id="guest"),
        change("base_province", "update", id=1, name="Renamed"),
        change("sku_info", id=2, spu_name="kettle", brand="Acme", category="kitchen"),
        *(
            order(*row)
            for row in [(1, 1, 1, 99, -1), (2, 1, 1, 1, 0), (2, 1, 1, 10, 0)]
        ),
        *(
            order(*row)
            for row in [(3, 2, 1, 20, 1), (4, 2, 9, 5, 1), (4, 2, 9, 777, 1, "update")]
        ),
        *(
            line(*row)
            for row in [(1, 1, 99, -1), (2, 1, 10), (3, 2, 20), (4, 1, 2), (5, 9, 3)]
        ),
    )
    catch_up(shop)
    return shop


@pytest.fixture(scope="module")
def answers(request, spark, stocked):
    return run_checks_concurrently(
        request,
        lambda name: collect_tuples(
            get_stored_reports(spark, stocked).answer(name, LAST, 2)
        ),
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_returns_expected_rows(answers, name):
    assert answers[name].result() == [(2, *row) for row in EXPECTED[name]]


def test_cli_report_defaults_to_seven_days(stocked, capsys):
    snapshot_args = options(
        stocked, users="user_info", provinces="base_province", skus="sku_info"
    )
    main(
        [
            "report",
            "order_totals",
            *snapshot_args,
            "--output",
            stocked.locations[0],
            "--date",
            str(LAST),
        ]
    )
    expected = {"days": 7, "order_count": 4, "order_amount": 134.0, "order_user": 2}
    assert json.loads(capsys.readouterr().out) == expected


def test_report_includes_newly_written_batches(spark, shop):
    reports = get_stored_reports(spark, shop)
    assert collect_tuples(reports.answer("visit_totals", LAST)) == [(7, 0, 0, 0)]
    shop.send("app_log", log(*VIEWS[0]))
    catch_up(shop)
    assert collect_tuples(reports.answer("visit_totals", LAST)) == [(7, 1, 1, 0)]
