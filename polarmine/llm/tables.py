"""Input tables, written intermediate tables and Arrow batch mapping."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from polarmine.session import new_run_dir


# Rows that an operator holds in memory together.
ROWS_AT_ONCE = 4000


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder in the shared work folder and read it back.

    Later stages start from the written files, so a lost executor never makes
    Spark repeat the work before this point.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=1)
def loaded(load: Callable, path: str):
    """``load(path)``, kept by a Python worker until an operator needs another vocabulary or none."""
    return load(path)


def _requests() -> int:
    return sum(loaded.cache_info()[:2])


def _apply(make: Callable[[], Callable[[pa.RecordBatch], pa.RecordBatch]],
           batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    before = _requests()
    convert = make()
    if _requests() == before:
        loaded.cache_clear()
    for batch in batches:
        for low in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield convert(batch.slice(low, ROWS_AT_ONCE))
        pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, make: Callable, schema: str | StructType) -> DataFrame:
    """Run ``make()`` once per task and the function it returns on each Arrow batch."""
    return df.mapInArrow(partial(_apply, make), schema)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores as it takes to differ from the columns of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def _attach(make: Callable, carry: list[str], name: str):
    convert = make()

    def both(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(batch.column, carry), convert(batch).to_struct_array()], [*carry, name])

    return both


def with_results(df: DataFrame, make: Callable, schema: str, name: str, carry: list[str]) -> DataFrame:
    """The columns ``carry`` of each row and what the operator finds for it, as a struct ``name``."""
    fields = [df.schema[column] for column in carry]
    return map_batches(df, partial(_attach, make, carry, name),
                       StructType([*fields, StructField(name, StructType.fromDDL(schema))]))


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]
