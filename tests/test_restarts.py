"""Tests that streaming job results are unaffected by batch boundaries, crashes and restarts."""

from zlib import crc32

import pytest
from pyspark.errors import StreamingQueryException

from tests.messy_shop import generate_messy_tables
from tests.support import (
    LARGE_INPUT_CONF,
    append_input_file,
    assert_same_rows,
    run_duckdb_sql,
    settings,
    run_checks_concurrently,
    write_inputs,
)
from tillflow.cluster.folders import Folder
from tillflow.plans.index import discover_queries
from tillflow.sources.upkeep import compact
from tillflow.streaming.job import StreamJob

JOBS = {
    name: query
    for name, query in discover_queries().items()
    if query.sql and "workspace" in query.parameters
}
TOPICS = (
    "app_log",
    "db_changes",
    "order_corrections",
    "page_log",
    "order_info",
    "order_detail",
)
ORDER_DEPENDENT_JOBS = {
    "stream_first_visit_expiry",
    "stream_active_counter",
    "stream_topic_throughput",
}
CDC_ENRICHED_JOBS = {
    "raw_logs_to_daily_actives",
    "raw_changes_to_order_wide",
    "order_wide_current",
}
NUM_BATCHES = 3


class WriteFailureInjector:
    """Injects write failures at the publish step for every second table of a job."""

    def __init__(self, monkeypatch):
        self.folders = set()
        self.failing = set()
        original_publish = Folder.publish

        def publish_with_failures(folder, staged, name):
            self.folders.add(folder.path)
            # Publish some partitions of a partitioned table to simulate a partial write.
            if folder.path not in self.failing or (
                "/" in name and crc32(name.encode()) % 2
            ):
                original_publish(folder, staged, name)
            if folder.path in self.failing:
                raise OSError("made-up outage")

        monkeypatch.setattr(Folder, "publish", publish_with_failures)

    def interrupt(self, run_job, root, parity):
        job_paths = sorted(
            path for path in list(self.folders) if path.startswith(f"{root}/")
        )
        failing_paths = job_paths[parity::2] or job_paths
        self.failing.update(failing_paths)
        with pytest.raises((StreamingQueryException, OSError), match="made-up outage"):
            run_job()
        self.failing.difference_update(failing_paths)


@pytest.fixture(scope="module")
def with_crashes(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("restarts")
    with pytest.MonkeyPatch.context() as monkeypatch, settings(spark, LARGE_INPUT_CONF):
        injector = WriteFailureInjector(monkeypatch)
        original_catch_up = StreamJob.catch_up

        def compact_and_catch_up(job):
            compact(
                table
                for table in job.tables()
                if table.folder.path not in injector.failing
            )
            return original_catch_up(job)

        monkeypatch.setattr(StreamJob, "catch_up", compact_and_catch_up)
        return run_checks_concurrently(
            request, lambda name: check_restart(spark, name, root / name, injector)
        )


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql_across_batches_and_crashes(with_crashes, name):
    with_crashes[name].result()


def check_restart(spark, name, tmp_path, injector):
    inputs = generate_messy_tables()
    topics = {topic: inputs.pop(topic) for topic in TOPICS}
    if name in ORDER_DEPENDENT_JOBS:
        for rows in topics.values():
            rows.sort(key=lambda row: (row["arrived_at"], row["seq"]))
    data_dir = write_inputs(tmp_path / "data", inputs)

    def run_job():
        return JOBS[name].run(spark, data_dir, workspace=str(tmp_path / "job"))

    for batch in range(NUM_BATCHES):
        for topic, rows in topics.items():
            start, end = (
                len(rows) * boundary // NUM_BATCHES for boundary in (batch, batch + 1)
            )
            append_input_file(data_dir, topic, rows[start:end])
        if batch:
            injector.interrupt(run_job, tmp_path, parity=batch % 2)
        result_df = run_job()

    expected = run_duckdb_sql(JOBS[name].sql, data_dir)
    if name in CDC_ENRICHED_JOBS:
        # Facts are enriched with dimension values as of their batch; the SQL uses the final values.
        dimension_cols = (
            "user_gender",
            "user_age",
            "province_name",
            "province_iso_code",
        )
        province_code_cols = (
            "province_area_code",
            "province_3166_2",
            "province_3166_2_code",
        )
        result_df = result_df.drop(*dimension_cols, *province_code_cols)
        expected = expected.select(result_df.columns)
    assert_same_rows(result_df.toArrow(), expected)
