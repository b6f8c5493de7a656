"""Row selection: time range filters, deduplication, ranking, sampling and tagged unions."""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    broadcast,
    col,
    concat_ws,
    count,
    lit,
    max_by,
    md5,
    row_number,
    struct,
)

from hourtide.functions.clock import timestamp_ntz_literal
from hourtide.operators.checks import fail_if_any
from hourtide.operators.joins import fits_broadcast, join_null_safe
from hourtide.session import checkpoint


def filter_time_range(
    df: DataFrame, time_col: str, start: dt.datetime, end: dt.datetime
) -> DataFrame:
    """Return the rows with ``time_col`` between ``start`` and ``end``, inclusive."""
    return df.filter(
        col(time_col).between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
    )


def in_date_range(time_col: str, start: dt.date, end: dt.date) -> Column:
    """Build a filter for the dates ``start`` to ``end``, inclusive, in a form that allows predicate pushdown."""
    return col(time_col).between(
        timestamp_ntz_literal(start),
        timestamp_ntz_literal(dt.datetime.combine(end, dt.time.max)),
    )


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Return the row with the lowest ``order_col``, which must be unique, for each combination of ``keys``.

    The first rows are identified from the key and order columns alone. If their ids fit in a broadcast, a
    semi join filters the table without sorting its wide rows; otherwise each task shuffles one row per key.
    """
    first_row_ids = checkpoint(
        df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select(order_col)
    )
    if fits_broadcast(first_row_ids):
        return df.join(broadcast(first_row_ids), order_col, "left_semi").select(
            *df.columns
        )
    return deduplicate_by_precedence(df, keys, bitwise_not(order_col))


def deduplicate_by_precedence(
    df: DataFrame, keys: Sequence[str], *precedence: Column | str
) -> DataFrame:
    """Keep the row with the highest ``precedence`` for each combination of ``keys``, treating null keys as equal.

    Uses an aggregate rather than a window, so a hot key shuffles only one row per task.
    """
    value_cols = [name for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*precedence)).alias("_best")
    )
    return deduplicated.select(*keys, "_best.*").select(*df.columns)


def rank_top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows sorted by ``order_by``, with a 1-based rank in ``place``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def stratified_sample(
    population: DataFrame,
    stratum_col: str,
    key_col: str,
    sample_size: int,
    seed: int,
    strict: bool = True,
) -> DataFrame:
    """Sample ``sample_size`` rows from each stratum of ``population``, which has one row per ``key_col``.

    An undersized stratum raises an error if ``strict``, and is otherwise returned in full.

    Rows are ordered by a seeded hash of their key, so the sample is deterministic and independent of
    input order. Adds the 1-based rank ``draw`` and ``n_in_stratum``. Each task shuffles only its first
    ``sample_size`` rows per stratum.
    """
    if sample_size < 1:
        raise ValueError(f"The sample size must be positive, got {sample_size}")
    stratum_sizes = checkpoint(
        population.groupBy(stratum_col).agg(count("*").alias("n_in_stratum"))
    )
    if strict:
        fail_if_any(
            stratum_sizes.filter(col("n_in_stratum") < sample_size),
            f"Too few members to draw {sample_size}",
        )
    key_hash = md5(concat_ws(":", lit(str(seed)), col(key_col).cast("string")))
    ranked = population.withColumn(
        "draw",
        row_number().over(Window.partitionBy(stratum_col).orderBy(key_hash, key_col)),
    )
    return join_null_safe(
        ranked.filter(col("draw") <= sample_size), stratum_sizes, [stratum_col]
    )


def union_with_source_tag(
    sources: Mapping[str | int, DataFrame], tag_col: str
) -> DataFrame:
    """Union DataFrames with the same columns, keeping duplicates, and prepend ``tag_col`` with each row's source."""
    return reduce(
        DataFrame.unionByName,
        [df.select(lit(name).alias(tag_col), "*") for name, df in sources.items()],
    )


def build_group_filters(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build a null-safe filter for each distinct combination of ``columns``, in a deterministic order.

    Intended for a small number of groups, such as study windows, that each get their own distributed model fit.
    """
    if not columns:
        return [lit(True)]
    groups = sorted(df.select(*columns).distinct().collect(), key=repr)
    return [
        reduce(operator.and_, [col(name).eqNullSafe(group[name]) for name in columns])
        for group in groups
    ]
