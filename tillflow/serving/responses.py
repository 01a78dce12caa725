"""Format query results as the JSON responses that the dashboard frontend expects."""

from __future__ import annotations

from datetime import date

from tillflow.serving.dashboard import Dashboard


def active_devices(dashboard: Dashboard, day: date) -> dict:
    """Return the day's DAU total, plus non-zero hourly counts for it and the previous day."""
    rows = dashboard.active_devices(day).collect()
    return {
        "dauTotal": rows[0].dau_total,
        "dauTd": {row.hr: row.dau_today for row in rows if row.dau_today},
        "dauYd": {row.hr: row.dau_yesterday for row in rows if row.dau_yesterday},
    }


def spend(
    dashboard: Dashboard, day: date, item_name: str, breakdown: str
) -> list[dict]:
    """Return up to three name/value entries for the spend chart."""
    spend_by_group = dashboard.spend(day, item_name, breakdown).select("name", "value")
    return [row.asDict() for row in spend_by_group.collect()]


def order_lines(
    dashboard: Dashboard,
    day: date,
    item_name: str,
    page_no: int = 1,
    page_size: int = 20,
) -> dict:
    """Return one page of matching order lines and the total match count."""
    page = dashboard.order_lines(day, item_name, page_no, page_size)
    return {
        "total": page.total,
        "detail": [row.asDict() for row in page.rows.collect()],
    }
