"""Identify entry page views and each device's first visit of the day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillflow.functions.times import event_date, event_hour, wall_clock_millis
from tillflow.operators.enrich import enrich_with_province, enrich_with_user
from tillflow.operators.ranking import first_per_key
from tillflow.schemas import DAILY_ACTIVE

# Ordering views per device requires both a device ID and a timestamp.
HAS_DEVICE_AND_TIME = "mid IS NOT NULL AND ts IS NOT NULL"


def get_entry_views(views: DataFrame, zone: str | None = None) -> DataFrame:
    """Return the views that start a visit, with date `dt` and hour `hr` in `zone` (default UTC)."""
    local_ts = wall_clock_millis("ts", zone) if zone else col("ts")
    entry_views = views.filter(f"{HAS_DEVICE_AND_TIME} AND last_page_id IS NULL")
    return entry_views.withColumns(
        {"dt": event_date(local_ts), "hr": event_hour(local_ts)}
    )


def get_first_visits(entry_views: DataFrame) -> DataFrame:
    """Return the first entry view per device and date, by arrival order."""
    return first_per_key(entry_views, ["mid", "dt"], ["seq"])


def enrich_first_visits(
    visits: DataFrame,
    users: DataFrame,
    provinces: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add user and province attributes, returning the daily-active columns and the view's `seq`."""
    enriched = enrich_with_province(
        enrich_with_user(visits, users, "dt", skewed_like), provinces, skewed_like
    )
    return enriched.select(*DAILY_ACTIVE.names, "seq")


def build_daily_actives(
    views: DataFrame, users: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Build the daily-active table from page views."""
    entry_views = get_entry_views(views)
    return enrich_first_visits(
        get_first_visits(entry_views), users, provinces, skewed_like=entry_views
    )
