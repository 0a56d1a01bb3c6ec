"""Run a plain function over Arrow batches of documents."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType


#: Rows turned into Python objects at a time.
BATCH_ROWS = 1000

_caches: list = []
_operator: list[str] = []


def worker_cache(build: Callable) -> Callable:
    """Keep what `build` returns in this Python worker until it runs another operator."""
    cached = lru_cache(maxsize=2)(build)
    _caches.append(cached)
    return cached


def start_operator(name: str) -> None:
    """Free what the worker's earlier operator kept: workers are reused, and several tables of words don't fit."""
    if _operator != [name]:
        _operator[:] = [name]
        for cached in _caches:
            cached.cache_clear()
        gc.enable()
        gc.collect()
        pa.default_memory_pool().release_unused()


def result_schema(docs: DataFrame, columns: str, id_col: str = "doc_id") -> StructType:
    """The document id as the input types it, followed by `columns` (a DDL string)."""
    return StructType([StructField(id_col, docs.schema[id_col].dataType)] + StructType.fromDDL(columns).fields)


def map_batches(
    docs: DataFrame, columns: list[str], fn: Callable[[Iterator[list[list]]], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Call fn once per partition with an iterator of batches, each a list of
    column values for `columns`; fn yields tables as dictionaries of columns."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start_operator(fn.__module__)
        parts = (b.slice(k, BATCH_ROWS) for b in batches for k in range(0, b.num_rows, BATCH_ROWS))
        for table in fn([c.to_pylist() for c in b.columns] for b in parts):
            yield pa.RecordBatch.from_pydict(table, schema=arrow)

    return docs.select(*columns).mapInArrow(run, schema)
