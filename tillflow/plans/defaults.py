"""Default parameters and paths for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from tillflow.cluster.scratch import new_scratch_path
from tillflow.reports.periods import Periods

PERIODS = Periods(last_day=date(2025, 3, 7))
RAW_PERIODS = Periods(last_day=date(2025, 3, 14))
ITEM_NAME = "Pro 手机"
SHOP_ZONE = "+08:00"


def resolve_job_paths(spark: SparkSession, workspace: str | None) -> tuple[str, str]:
    """Return a job's output and checkpoint paths under `workspace` or a new scratch directory."""
    workspace = workspace or new_scratch_path(spark, "job")
    return f"{workspace}/output", f"{workspace}/progress"
