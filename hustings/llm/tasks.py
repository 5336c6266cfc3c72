"""Running Python over Arrow batches with a bounded amount of data in hand."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OUTPUT_BATCH_BYTES = 1 << 22
_CONVERSION_BATCH_SIZE = 256


def chunk_by_weight[T](
    items: Iterable[T], weight: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Consecutive lists of items, each closed as soon as it weighs `limit`."""
    chunk, total = [], 0
    for item in items:
        chunk.append(item)
        total += weight(item)
        if total >= limit:
            yield chunk
            chunk, total = [], 0
    if chunk:
        yield chunk


def to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A non-empty list of tuples as an Arrow batch."""
    columns = zip(zip(*rows, strict=True), schema.types, strict=True)
    return pa.record_batch(
        [pa.array(values, kind) for values, kind in columns], schema=schema
    )


def _values(column: pa.Array) -> Iterator:
    for start in range(0, len(column), _CONVERSION_BATCH_SIZE):
        yield from column.slice(start, _CONVERSION_BATCH_SIZE).to_pylist()


def _row_bytes(row: tuple) -> int:
    return sum(map(sys.getsizeof, row))


def map_rows(
    df: DataFrame, function: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Pass each partition's rows, as tuples and in order, through a generator function."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_values, batch.columns), strict=True)
        )
        for chunk in chunk_by_weight(function(rows), _row_bytes, OUTPUT_BATCH_BYTES):
            yield to_record_batch(chunk, arrow_schema)

    # Plans show the step under this name.
    run.__name__ = getattr(function, "func", function).__name__
    return df.mapInArrow(run, result_type)


def to_utf8_bytes(text: Column | str) -> Column:
    """A text's bytes; a null text has none."""
    return F.coalesce(text, F.lit("")).cast("binary")


def make_struct_udf(
    function: Callable[..., tuple], schema: str
) -> Callable[..., Column]:
    """Turn a function of one row's values into a column function that gives a struct."""
    result_type = StructType.fromDDL(schema)
    arrow_type = pa.struct(to_arrow_schema(result_type))

    def run(*columns):
        return pa.array(list(map(function, *map(_values, columns))), arrow_type)

    run.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(run, result_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """The number of partitions that the session gives a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
