"""Setup for Python workers that run this package's code on the executors."""

from __future__ import annotations

from pathlib import Path
from threading import Lock
from uuid import uuid4
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "8m"

_PACKAGE_DIR = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()
_prepare_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors once per SparkContext and cap the Arrow batch size in bytes.

    Spark's default batch size assumes small rows. An explicitly configured limit is preserved.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
    with _prepare_lock:
        # If the package is not a directory, spark-submit has already shipped it as an archive.
        if spark.sparkContext in _prepared_contexts or not _PACKAGE_DIR.is_dir():
            return
        staging_dir = Path(SparkFiles.getRootDirectory(), f"outbox-{uuid4().hex}")
        staging_dir.mkdir()
        with ZipFile(staging_dir / f"{_PACKAGE_DIR.name}-sources.zip", "w") as archive:
            for source in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        spark.sparkContext.addPyFile(archive.filename)
        _prepared_contexts.add(spark.sparkContext)
