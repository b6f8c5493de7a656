"""Column expressions for processing a document's words, lines or matches without leaving the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    inline,
    lit,
    log2,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Build the key that identifies and sorts documents: ``doc_id`` (nulls last), then a hash of ``text``."""
    return F.struct(
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., ``count`` - 1, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count.cast("int") - 1)).otherwise(
        array().cast("array<int>")
    )


def sum_array(numbers: Column, zero: int | float = 0) -> Column:
    """Sum an array. Its elements must have the same type as ``zero``."""
    return aggregate(numbers, lit(zero), lambda acc, x: acc + x)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a running sum or maximum.

    Each pass doubles the stride, so this is O(n log n), whereas appending to an array would be O(n^2).
    """

    def scan_step(values: Column, stride: Column) -> Column:
        return transform(
            values,
            lambda x, i: when(i >= stride, combine(values[i - stride], x)).otherwise(x),
        )

    passes = indices(ceil(log2(size(numbers) + 1)))
    return aggregate(
        transform(passes, lambda exponent: F.pow(2, exponent).cast("int")),
        numbers,
        scan_step,
    )


def quoted(name: str) -> str:
    """Quote ``name`` with backticks so it resolves as a single column, even if it contains dots."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def explode_structs(df: DataFrame, structs: Column) -> DataFrame:
    """Explode ``structs`` into one row per element. Fields become columns, replacing any with the same name."""
    field_names = {name.lower() for name in df.select(inline(structs)).columns}
    return df.select(
        *[quoted(name) for name in df.columns if name.lower() not in field_names],
        inline(structs),
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as columns, evaluating it once no matter how many later steps use them."""
    return explode_structs(df, array(struct))
