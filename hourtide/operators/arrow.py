"""Arrow bridge from packed series to NumPy, for the few steps that Spark's built-in functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Record = dict[str, Any]

# Large enough to benefit from vectorisation, small enough for the working arrays to fit in the CPU cache.
SERIES_PER_CALL = 32


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow column to a Python list, with arrays as NumPy arrays and structs as dicts."""
    if pa.types.is_struct(column.type):
        fields = [_to_python_values(field) for field in column.flatten()]
        values = [
            dict(zip(column.type.names, row, strict=True))
            for row in zip(*fields, strict=True)
        ]
    elif pa.types.is_list(column.type) or pa.types.is_large_list(column.type):
        elements = column.values.to_numpy(zero_copy_only=False)
        values = np.split(elements, column.offsets.to_numpy())[1:-1]
    else:
        return column.to_pylist()
    return [
        value if valid else None
        for value, valid in zip(values, column.is_valid().to_pylist(), strict=True)
    ]


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_ddl: str,
    compute: Callable[[list[Record]], Sequence[Mapping[str, Any]]],
    drop: Sequence[str] = (),
) -> DataFrame:
    """Add the columns declared in ``output_ddl``, computed in Python from ``input_cols``.

    ``compute`` takes a small batch of rows as dicts and returns one dict per row; missing keys become
    null. Other columns pass through unchanged, except those in ``drop``.
    """
    output_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    passthrough_cols = [field.name for field in passthrough_fields]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            records = _to_python_values(batch.select(input_cols).to_struct_array())
            for start in range(0, len(records), SERIES_PER_CALL):
                results = pa.RecordBatch.from_pylist(
                    compute(records[start : start + SERIES_PER_CALL]), arrow_schema
                )
                passthrough = batch.select(passthrough_cols).slice(
                    start, SERIES_PER_CALL
                )
                yield pa.record_batch(
                    passthrough.columns + results.columns,
                    names=passthrough_cols + arrow_schema.names,
                )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + output_schema.fields)
    )
