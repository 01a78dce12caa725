"""Tests for stored tables, scratch storage, partition pruning and predicate pushdown."""

import time
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.sql.functions import col, desc, raise_error, when

from tests.support import (
    create_input_df,
    get_physical_plan,
    time_string_at,
    collect_tuples,
)
from tillflow.cluster.scratch import materialize, scratch_scope, get_shared_folder
from tillflow.schemas import DATE, LONG, STRING, build_struct
from tillflow.sources import archive, pruning, tables, upkeep
from tillflow.sources.pruning import build_range_filter
from tillflow.sources.tables import KeyedTable, Table

SCHEMA = build_struct(dt=DATE, id=LONG, seq=LONG, note=STRING)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA).coalesce(1)


@pytest.fixture
def plain(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "odd [name]"), SCHEMA, partition_by="dt", sort_by="id"
    )


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        keys=["id", "dt"],
        prefer=[desc("seq")],
        partition_by="dt",
    )


def test_read_scans_only_requested_partitions(plain, rows):
    assert plain.read([MONDAY]).collect() == []
    plain.append(rows((MONDAY, 1, 1, "a"), (TUESDAY, 2, 2, "b"), (None, 3, 3, "c")))
    plain.append(rows((MONDAY, 1, 1, "a")))
    monday_df = plain.read([MONDAY])
    assert collect_tuples(monday_df, "note") == [("a",), ("a",)]
    assert all(f"dt={MONDAY}" in path for path in monday_df.inputFiles())
    assert collect_tuples(plain.read([None]), "note") == [("c",)]
    assert plain.read([date(2020, 1, 1)]).collect() == []


def test_batch_replay_is_idempotent_and_prior_state_is_readable(plain, rows):
    for batch_id in (0, 1, 1, 0):
        plain.append(rows((MONDAY, batch_id, 0, None)), batch_id)
    assert collect_tuples(plain.read(), "id") == [(0,), (1,)]
    assert collect_tuples(plain.read(before=1), "id") == [(0,)]


def test_upsert_replaces_entire_row_and_ignores_stale_versions(keyed, rows):
    initial_df = rows((MONDAY, 1, 1, "old"), (MONDAY, 2, 2, "untouched"))
    for batch_df in (
        initial_df,
        rows((MONDAY, 1, 4, None), (MONDAY, 1, 3, "between")),
        initial_df,
    ):
        keyed.upsert(batch_df)
    assert collect_tuples(keyed.read(), "id", "seq", "note") == [
        (1, 4, None),
        (2, 2, "untouched"),
    ]


def test_upsert_deletes_replaced_rows_unless_rewritten(keyed, rows):
    keyed.upsert(rows((MONDAY, 1, 1, "a"), (MONDAY, 2, 1, "b"), (TUESDAY, 3, 1, "c")))
    keyed.upsert(rows((MONDAY, 1, 1, "new")), replacing=keyed.read([MONDAY]))
    assert collect_tuples(keyed.read(), "id", "note") == [(1, "new"), (3, "c")]


def test_failed_write_leaves_no_partial_output(keyed, rows, tmp_path):
    keyed.upsert(rows((MONDAY, 1, 1, "kept")))
    updates_df = rows((MONDAY, 1, 2, "new"), (TUESDAY, 2, 2, "new"))
    failing_expr = when(col("id") == 2, raise_error("made-up failure")).otherwise(
        col("note")
    )
    with pytest.raises(Exception, match="made-up failure"):
        keyed.upsert(updates_df.withColumn("note", failing_expr))
    assert collect_tuples(keyed.read(), "note") == [("kept",)]
    assert len(list(tmp_path.iterdir())) == 1
    keyed.upsert(updates_df)
    assert collect_tuples(keyed.read(), "note") == [("new",), ("new",)]


def test_upsert_does_not_rewrite_existing_files(keyed, rows, tmp_path):
    keyed.upsert(rows((MONDAY, 0, 0, None)), 0)
    for batch_id in range(1, 12):
        existing_files = set(tmp_path.rglob("*.parquet"))
        keyed.upsert(rows((TUESDAY, batch_id, 0, None)), batch_id)
        (new_file,) = existing_files ^ set(tmp_path.rglob("*.parquet"))
        assert f"dt={TUESDAY}" in new_file.parts


def test_compaction_preserves_rows_replay_snapshot_and_active_readers(keyed, rows):
    keyed.upsert(rows((MONDAY, 0, 0, None), (TUESDAY, 9, 0, None)), 0)
    snapshot_df = keyed.read([MONDAY])
    for batch_id in range(1, 5):
        keyed.upsert(rows((MONDAY, batch_id % 3, batch_id, None)), batch_id)
    keyed.upsert(rows((TUESDAY, 9, 5, None)), 5)
    upkeep.compact([keyed])
    assert collect_tuples(snapshot_df, "id", "seq") == [(0, 0)]
    upkeep.remove_superseded([keyed])
    monday_df = keyed.read([MONDAY])
    assert collect_tuples(monday_df, "id", "seq") == [(0, 3), (1, 4), (2, 2)]
    assert len(monday_df.inputFiles()) == 1 and "Exchange" not in get_physical_plan(
        monday_df
    )
    assert collect_tuples(keyed.read([TUESDAY], before=5), "id", "seq") == [(9, 0)]

    keyed.upsert(rows(), 6, replacing=monday_df)
    keyed.rewrite()
    assert collect_tuples(keyed.read(), "id", "seq") == [(9, 5)]


def test_cleanup_removes_only_folders_from_current_run(spark, rows, tmp_path):
    Table(spark, str(tmp_path), SCHEMA).append(rows((MONDAY, 0, 0, None)), 0)
    (previous_run_dir,) = tmp_path.iterdir()
    reopened_table = Table(spark, str(tmp_path), SCHEMA)
    reopened_table.append(rows((MONDAY, 1, 0, None)), 1)
    reopened_table.rewrite()
    assert upkeep.remove_superseded([reopened_table]) == [str(previous_run_dir)]
    assert previous_run_dir.exists() and len(list(tmp_path.iterdir())) == 2
    assert collect_tuples(reopened_table.read(), "id") == [(0,), (1,)]


def test_background_compaction_runs_during_writes(plain, rows, monkeypatch):
    monkeypatch.setattr(upkeep, "CROWDED_BATCHES", 2)
    with upkeep.kept_compact([plain], every_seconds=0.1):
        for batch_id in range(8):
            plain.append(rows((MONDAY, batch_id, 0, None)), batch_id)
        plain.append(rows((TUESDAY, 8, 0, None)), 8)
        deadline = time.monotonic() + 60
        while (
            len(plain.folder.names(f"dt={MONDAY}")) > 1 and time.monotonic() < deadline
        ):
            time.sleep(0.1)
    assert len(plain.folder.names(f"dt={MONDAY}")) == 1
    assert collect_tuples(plain.read(), "id") == [(row_id,) for row_id in range(9)]


def test_read_in_place_shuffles_only_conflicting_keys(keyed, rows, monkeypatch):
    for batch_id in range(3):
        keyed.upsert(rows((MONDAY, batch_id, 1, "first")), batch_id, new=True)
    assert "Exchange" not in get_physical_plan(keyed.read_in_place([MONDAY]))
    keyed.upsert(
        rows((MONDAY, 1, 2, "second")), 3, replacing=rows((MONDAY, 2, 1, None))
    )
    assert (
        get_physical_plan(keyed.read_in_place([MONDAY])).count("BroadcastHashJoin") == 2
    )
    for limit in (100, 1):
        monkeypatch.setattr(tables, "MAX_CONTESTED_KEYS", limit)
        assert collect_tuples(keyed.read_in_place([MONDAY]), "id", "note") == [
            (0, "first"),
            (1, "second"),
        ]


def test_archive_prunes_lines_by_date_and_deduplicates_replayed_headers(
    spark, tmp_path
):
    lines_path = f"{tmp_path}/lines"
    headers_path = f"{tmp_path}/headers"
    assert archive.read_lines(spark, lines_path, MONDAY).collect() == []
    batch = [
        {"id": 1, "create_time": time_string_at(days=3, seconds=offset)}
        for offset in (-1, 0)
    ]
    for _ in range(2):
        archive.append_lines(create_input_df(spark, "order_detail", batch), lines_path)
        archive.upsert_headers(
            create_input_df(spark, "order_info", batch), headers_path
        )
    monday_df = archive.read_lines(spark, lines_path, MONDAY)
    assert collect_tuples(monday_df, "seq") == [(1,), (1,)]
    assert "PartitionFilters: [is" in get_physical_plan(monday_df)
    assert collect_tuples(spark.read.parquet(headers_path), "id", "seq") == [(1, 2)]


def test_lookup_prunes_partitions_and_pushes_down_probe_keys(plain, rows, as_if_huge):
    plain.append(
        rows((MONDAY, 1, 1, "a"), (MONDAY, None, 2, "b"), (TUESDAY, 1, 3, "c"))
    )
    probe_df = rows((MONDAY, 1, 0, None), (MONDAY, None, 0, None), (MONDAY, 9, 0, None))
    assert collect_tuples(plain.matching(probe_df, ["dt", "id"]), "note") == [
        ("a",),
        ("b",),
    ]
    assert collect_tuples(plain.unseen(probe_df, ["dt", "id"]), "id") == [(9,)]
    matched_df = plain.matching(probe_df, ["dt", "id"])
    assert all(f"dt={MONDAY}" in path for path in matched_df.inputFiles())
    assert "PushedFilters: [Or(" in get_physical_plan(matched_df)


def test_lookup_with_sparse_keys_returns_all_matches(
    plain, rows, as_if_huge, monkeypatch
):
    monkeypatch.setattr(pruning, "MAX_NAMED_PARTITIONS", 1)
    ids = [sign * 2**bit for sign in (-1, 1) for bit in range(63)]
    sparse_df = rows(
        *[(day, row_id, 0, None) for row_id in ids for day in (MONDAY, TUESDAY)]
    )
    plain.append(sparse_df)
    assert plain.matching(sparse_df, ["dt", "id"]).count() == 2 * len(ids)


def test_outlier_key_does_not_widen_range_filter_to_full_scan(spark):
    probe_df = spark.range(99_000, 100_000).union(spark.range(5, 6))
    assert (
        spark.range(100_000).filter(build_range_filter(probe_df, "id")).count() == 1_001
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        path = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
