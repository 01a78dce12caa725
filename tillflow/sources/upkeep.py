"""Table maintenance that runs separately from the streaming jobs, never inside a micro-batch."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Event, Thread

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillflow.cluster.scratch import materialize, scratch_scope
from tillflow.operators.enrich import look_up
from tillflow.sources.tables import Table

UPKEEP_SECONDS = 5 * 60
CROWDED_BATCHES = 30

PERSONAL_COLUMNS = ("user_id", "user_gender", "user_age")


def compact(tables: Iterable[Table], least_batches: int = 2) -> None:
    """Compact each partition with at least `least_batches` batches into one merged directory.

    A table's latest batch is excluded, because its job may still need to replay it.
    """
    for table in tables:
        if not table.topic:
            table.rewrite(
                least_batches=least_batches, before=max(0, table.last_batch_id)
            )


def remove_superseded(tables: Iterable[Table]) -> list[str]:
    """Delete superseded directories written by this run, and return the paths of the rest."""
    remaining_paths = []
    for table in tables:
        for batch_dir in [] if table.topic else table.superseded():
            if batch_dir in table.folder.published:
                table.folder.remove(batch_dir)
            else:
                remaining_paths.append(table.folder / batch_dir)
    return remaining_paths


@contextmanager
def kept_compact(
    tables: Sequence[Table], every_seconds: float = UPKEEP_SECONDS
) -> Iterator[None]:
    """Compact tables periodically in a background thread while the context is active.

    Readers have one interval to finish before superseded files are deleted.
    """
    stop_event = Event()

    def run_compaction_loop() -> None:
        while not stop_event.wait(every_seconds):
            try:
                remove_superseded(tables)
                compact(tables, CROWDED_BATCHES)
            except Exception:
                logging.getLogger(__name__).exception(
                    "compaction failed and will be tried again"
                )

    worker = Thread(target=run_compaction_loop, name="table upkeep", daemon=True)
    worker.start()
    try:
        yield
    finally:
        stop_event.set()
        worker.join()


def anonymize_users(
    tables: Sequence[Table], closed_accounts_df: DataFrame
) -> list[str]:
    """Null out user ID, gender and age in partitioned tables for each `id` in `closed_accounts_df`.

    No rows are deleted, so counts and revenue are unchanged. Only partitions with a stored row
    version for one of these accounts are rewritten, and an interrupted run is safe to retry.

    The jobs that write these tables should be stopped at a batch boundary first.

    Superseded files are deleted if this run wrote them. Paths from earlier runs are returned
    instead: they are no longer read, but erasure is complete only once the operator deletes them.
    """
    masked_columns = {
        name: when(col("_closed").isNull(), col(name)) for name in PERSONAL_COLUMNS
    }
    with scratch_scope():
        accounts_df = materialize(
            closed_accounts_df.select("id", lit(True).alias("_closed")).distinct()
        )

        def mask_pii(df: DataFrame) -> DataFrame:
            return look_up(df, "user_id", accounts_df).withColumns(masked_columns)

        for table in tables:
            partition_col = col(table.partition_by[0]).cast("string").alias("place")
            partition_users_df = look_up(
                table.versions().select(partition_col, "user_id").distinct(),
                "user_id",
                accounts_df,
            )
            affected_partitions = (
                partition_users_df.filter("_closed")
                .select("place")
                .distinct()
                .collect()
            )
            table.rewrite([row.place for row in affected_partitions], mask_pii)
    return remove_superseded(tables)
