"""Arrow batches in and out of the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

SLICE_ROWS = 2_000


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that the Python objects made from
    one batch stay small when texts are long."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes empty."""
    return [b or b"" for b in column.cast(pa.large_binary()).to_pylist()]


def strings(column: pa.Array) -> list[str]:
    """The column's texts; null becomes empty."""
    return [s or "" for s in column.to_pylist()]


def type_of(df: DataFrame, column: str) -> str:
    """The column's type as it is written in a schema string."""
    return _written(df.schema[column].dataType)


def _written(kind: DataType) -> str:
    if isinstance(kind, StructType):
        return "struct<" + ", ".join(f"`{f.name}`: {_written(f.dataType)}" for f in kind.fields) + ">"
    if isinstance(kind, ArrayType):
        return f"array<{_written(kind.elementType)}>"
    if isinstance(kind, MapType):
        return f"map<{_written(kind.keyType)}, {_written(kind.valueType)}>"
    return kind.simpleString()
