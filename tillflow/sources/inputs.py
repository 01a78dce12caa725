"""Read input tables stored as `<name>.parquet` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillflow.schemas import INPUT_SCHEMAS


def get_input_path(data_dir: str, name: str) -> str:
    """Return an input table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(
        get_input_path(data_dir, name)
    )
