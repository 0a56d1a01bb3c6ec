"""Table access and input validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs; raised before any row is read."""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table `name` stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Fail with the missing column names if `df` lacks any of `required`.

    Only the schema is inspected, so the check runs before any data is read.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{source} lacks required column(s): {', '.join(missing)}")
