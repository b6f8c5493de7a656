"""Joins between a very large table and a lookup table whose size is only known at run time.

The lookup is materialized once and measured. It is broadcast if it fits within the session's
``spark.sql.autoBroadcastJoinThreshold``, which avoids shuffling the large side. Otherwise both
sides are shuffled, and hot keys are salted to spread their rows across tasks.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from hourtide.functions.numbers import array_sum, ascending_sequence, total
from hourtide.session import checkpoint

ROWS_PER_SALT = 1_000_000
KEY_BUCKETS = 65_536
HASH_TABLE_BYTES_PER_TASK = 64 * 1024**2
SLOT_BYTES = 8
FILTER_BYTES_PER_KEY = 2
MAX_FILTER_BYTES = 32 * 1024**2
WORDS_PER_BLOCK = 16


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        n_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        n_bytes = reduce(
            operator.add,
            [
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ],
        )
    elif isinstance(data_type, ArrayType):
        n_bytes = array_sum(
            transform(
                value, lambda item: _estimate_value_bytes(item, data_type.elementType)
            )
        )
    elif isinstance(data_type, MapType):
        keys_type = ArrayType(data_type.keyType)
        values_type = ArrayType(data_type.valueType)
        n_bytes = _estimate_value_bytes(
            map_keys(value), keys_type
        ) + _estimate_value_bytes(map_values(value), values_type)
    else:
        return lit(SLOT_BYTES)
    return coalesce(n_bytes, lit(0)) + SLOT_BYTES


def _measure_size_bytes(df: DataFrame) -> int:
    return df.agg(total(_estimate_value_bytes(struct("*"), df.schema))).collect()[0][0]


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, which is negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    amount, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df``, which should be checkpointed, fits within the broadcast threshold."""
    return _measure_size_bytes(df) <= broadcast_limit(df.sparkSession)


def with_merge_hint(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to ``df``, for joins in which both sides grow with the data.

    Without the hint Spark may broadcast a large input, because it estimates sizes from compressed
    files and does not account for the arrays and rows derived from them.
    """
    return df.hint("merge")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join key columns from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    strategy: str = "merge",
    rows_per_salt: int = ROWS_PER_SALT,
    row_count: str | None = None,
) -> DataFrame:
    """Perform a shuffle join, salting the hot keys of ``rows`` to spread them across tasks.

    Skew is detected by counting rows in ``KEY_BUCKETS`` hash buckets of the join key, which needs
    almost no shuffle and bounds the size of the broadcast table of hot buckets. A hot bucket gets one
    salt per ``rows_per_salt`` rows, or per twice the mean bucket size if that is larger. Only lookup
    rows in hot buckets are replicated, once per salt.

    The salt is a hash of the row, so partitioning is deterministic across task retries. Exact
    duplicates therefore share a salt and should be aggregated first. If the lookup already has
    per-key row counts, pass that column as ``row_count`` to avoid an extra scan of ``rows``.
    """
    bucket = pmod(
        xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys]),
        lit(KEY_BUCKETS),
    )
    count_source, weight = (lookup, col(row_count)) if row_count else (rows, lit(1))
    counts = checkpoint(
        count_source.groupBy(bucket.alias("_bucket")).agg(F.sum(weight).alias("count"))
    )
    n_rows, max_bucket_rows = counts.agg(total("count"), F.max("count")).collect()[0]
    target_rows = max(rows_per_salt, 2 * n_rows / KEY_BUCKETS)
    if not n_rows or max_bucket_rows <= target_rows:
        return join_null_safe(rows, lookup.hint(strategy), keys, how)

    skewed = broadcast(
        counts.select(
            "_bucket", ceil(col("count") / target_rows).alias("_parts")
        ).filter("_parts > 1")
    )
    n_salts = coalesce("_parts", lit(1))
    hashable = [
        rows[index]
        for index, field in enumerate(rows.schema)
        if not isinstance(field.dataType, MapType)
    ]
    salted_rows, replicated_lookup = (
        df.withColumn("_bucket", bucket)
        .join(skewed, "_bucket", "left")
        .withColumn("_salt", salt)
        .drop(*skewed.columns)
        for df, salt in [
            (rows, pmod(xxhash64(*hashable), n_salts)),
            (lookup, explode(ascending_sequence(0, n_salts - 1))),
        ]
    )
    return join_null_safe(
        salted_rows, replicated_lookup.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
) -> DataFrame:
    """Join ``lookup`` to ``rows`` with null-safe keys, using a broadcast join if it fits and a salted join otherwise.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. With no join keys the lookup must be a
    single row of global aggregates, which is added to every row. See ``salted_join`` for ``row_count``.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be attached by a {how} join")
    if not keys:
        return (
            rows.withColumn("_all", lookup.select(struct("*")).scalar())
            .select("*", "_all.*")
            .drop("_all")
        )
    lookup = checkpoint(lookup)
    size_bytes = _measure_size_bytes(lookup)
    if size_bytes <= broadcast_limit(lookup.sparkSession):
        return join_null_safe(rows, broadcast(lookup), keys, how)
    # A shuffle hash join avoids sorting the large side, but each lookup partition must fit in memory.
    bytes_per_task = size_bytes / int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    strategy = (
        "shuffle_hash" if bytes_per_task <= HASH_TABLE_BYTES_PER_TASK else "merge"
    )
    return salted_join(rows, lookup, keys, how, strategy, row_count=row_count)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(*[col(key).cast(rows.schema[key].dataType) for key in keys])


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, n_keys: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``keys_df`` and definite non-matches.

    A Bloom filter of ``keys_df`` is built on the cluster and broadcast. Its bit array is capped at
    ``MAX_FILTER_BYTES``; beyond that, more keys only raise the false positive rate. ``keys_df`` is
    counted unless ``n_keys`` is given, so it should be checkpointed.
    """
    n_keys = keys_df.count() if n_keys is None else n_keys
    n_blocks = max(
        1,
        min(n_keys * FILTER_BYTES_PER_KEY, MAX_FILTER_BYTES)
        // (WORDS_PER_BLOCK * SLOT_BYTES),
    )

    def slice_hash(shift: int, modulus: int) -> Column:
        return (shiftrightunsigned("_hash", shift) % modulus).cast("int")

    def with_hash_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_hash", _key_hash(rows, keys_df.columns)).withColumn(
            "_block", slice_hash(36, n_blocks)
        )

    # Each key sets up to five bits within one word of one block.
    word_index = slice_hash(30, WORDS_PER_BLOCK)
    one = lit(1).cast("long")
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        [call_function("shiftleft", one, slice_hash(6 * n, 64)) for n in range(5)],
    )
    key_masks = (
        with_hash_columns(keys_df)
        .repartition("_block")
        .select("_block", word_index.alias("_word"), mask.alias("_bits"))
    )
    words_sql = ", ".join(
        f"bit_or(if(_word = {index}, _bits, 0))" for index in range(WORDS_PER_BLOCK)
    )
    blocks = checkpoint(
        key_masks.groupBy("_block").agg(expr(f"array({words_sql})").alias("_words"))
    )
    probed = with_hash_columns(rows).join(broadcast(blocks), "_block", "left")
    may_match = get("_words", word_index).bitwiseAND(mask).eqNullSafe(mask)
    return tuple(
        probed.filter(condition).drop("_hash", *blocks.columns)
        for condition in (may_match, ~may_match)
    )


def prefilter_by_hash(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows``, without shuffling them, to those that may match ``keys_df`` on its columns.

    This is a cheap prefilter for an exact join and may return false positives. It broadcasts a 64-bit
    hash per key if the hashes fit, and otherwise falls back to ``split_by_bloom_filter``. If broadcasting
    is disabled, all rows are returned. ``keys_df`` should be checkpointed.
    """
    limit = broadcast_limit(keys_df.sparkSession)
    if limit < 0:
        return rows
    key_hash = _key_hash(rows, keys_df.columns)
    n_keys = keys_df.count()
    if n_keys * SLOT_BYTES > limit:
        return split_by_bloom_filter(rows, keys_df, n_keys)[0]
    return rows.join(
        broadcast(keys_df.select(key_hash.alias("_hash"))),
        key_hash == col("_hash"),
        "left_semi",
    )
