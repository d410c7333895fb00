"""Skew-tolerant many-to-one joins and null-safe joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    broadcast,
    col,
    concat,
    expr,
    isnotnull,
    lit,
    struct,
    to_json,
    xxhash64,
)

from rxtally.operators.bloom import BloomFilter
from rxtally.operators.heavy_hitters import heavy_hitters
from rxtally.operators.sizing import SizedFrame, measure
from rxtally.schema import quoted, to_sql_literal
from rxtally.session import FILTER_KEYS_THRESHOLD, GROUP_ROWS_THRESHOLD

# A key with less than 1/N of an average shuffle partition's rows cannot cause significant skew.
_HOT_KEYS_PER_TASK = 10


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join in which null matches null. The key columns come from `left`."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    frame: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Null-safe left, inner, semi or anti join to a lookup table that has one row per key and grows with the data.

    A small lookup is broadcast. For a large one, hot keys use a broadcast join against their own lookup rows, and
    only the remaining rows are shuffled. This reads `frame` up to four times, so it should be cheap to read.
    AQE alone can miss a hot key: it detects skew by compressed size, and repeated values compress very well.
    """
    key_hash = xxhash64(*keys)
    hot_hashes = None if lookup.is_small else _find_hot_key_hashes(frame, key_hash)
    if hot_hashes is None:
        return join_null_safe(frame, lookup.for_join(), keys, how)

    def join_hot_keys(df: DataFrame, join_type: str) -> DataFrame:
        return df.join(broadcast(hot_hashes), key_hash == col("_hot_hash"), join_type)

    # Hashes depend on the data type, so the key types must match on both sides.
    cast_lookup = lookup.frame.withColumns(
        {key: col(key).cast(frame.schema[key].dataType) for key in keys}
    )
    hot_joined = join_null_safe(
        join_hot_keys(frame, "semi"),
        broadcast(join_hot_keys(cast_lookup, "semi")),
        keys,
        how,
    )
    return join_null_safe(
        join_hot_keys(frame, "anti"), lookup.for_join(), keys, how
    ).unionByName(hot_joined)


def join_sparse(
    frame: DataFrame, lookup: SizedFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Variant of `join_lookup` for when most rows of `frame` have no match, such as joining a table to its changes.

    For a large lookup, a Bloom filter on its keys lets unmatched rows skip the shuffle, at the cost of one more scan.
    """
    unmatched, candidates = _split_by_bloom_filter(frame, lookup, keys)
    joined = join_lookup(candidates, lookup, keys, how)
    if unmatched is None or how in ("inner", "semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def build_key_filter(keys: SizedFrame, key_name: str) -> Column | None:
    """Build a null-safe IN predicate on `key_name` from the values in `keys`. Return None if `keys` is too large."""
    if not keys.is_small or keys.rows > FILTER_KEYS_THRESHOLD.of(
        keys.frame.sparkSession
    ):
        return None
    key = col(quoted(key_name))
    data_type = keys.frame.schema[key_name].dataType
    values = dict.fromkeys(
        value for (value,) in keys.frame.select(key.cast("string")).collect()
    )
    literals = ", ".join(
        to_sql_literal(value, data_type) for value in values if value is not None
    )
    predicate = expr(f"{quoted(key_name)} IN ({literals or 'NULL'})")
    return predicate | key.isNull() if None in values else predicate


def filter_by_keys(
    table: DataFrame, keys: DataFrame, bucketed: bool = False
) -> DataFrame:
    """Filter a stored table by `keys`, a DataFrame with one of the table's columns. Null keys never match.

    Small key sets are pushed down to the scan as a predicate, enabling data skipping. Larger ones use a semi join.
    Set `bucketed` if the table is bucketed by that column, so that the join uses its existing buckets.
    """
    (key_name,) = keys.columns
    key = col(quoted(key_name))
    data_type = table.schema[key_name].dataType
    distinct_keys = measure(
        keys.select(key.try_cast(data_type).alias(key_name))
        .where(key.isNotNull())
        .distinct()
    )
    if (predicate := build_key_filter(distinct_keys, key_name)) is not None:
        return table.where(predicate)
    if bucketed:
        _, candidates = _split_by_bloom_filter(table, distinct_keys, [key_name])
        return candidates.join(
            distinct_keys.for_join().toDF("_key"), key == col("_key"), "semi"
        )
    return join_sparse(table, distinct_keys, [key_name], "semi")


def enrich(
    frame: DataFrame,
    lookup: DataFrame | SizedFrame,
    keys: Sequence[str],
    strict: bool = False,
) -> DataFrame:
    """Add the non-key columns of `lookup`, whose keys must be unique and non-null.

    A null or unmatched key yields nulls. With `strict`, the job fails instead and the error reports the key.
    Wrap a lookup that grows with the data in `measure`; otherwise Spark picks the join strategy by file size.
    """
    lookup_df = lookup.frame if isinstance(lookup, SizedFrame) else lookup
    flagged_lookup = lookup_df.withColumn("_found", lit(True))
    if isinstance(lookup, SizedFrame):
        joined = join_lookup(frame, lookup._replace(frame=flagged_lookup), keys)
    else:
        joined = frame.join(flagged_lookup, list(keys), "left")
    if strict:
        message = concat(
            lit("unknown key "), to_json(struct(*keys), {"ignoreNullFields": "false"})
        )
        joined = joined.where(assert_true(isnotnull("_found"), message).isNull())
    return joined.select(
        *frame.columns, *(name for name in lookup_df.columns if name not in keys)
    )


def attach_group_stat(
    frame: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Join each group's aggregates back to its rows. A window would send a whole group to one task."""
    return join_lookup(
        frame, measure(frame.groupBy(*group_cols).agg(*agg_exprs)), group_cols
    )


def global_stat(frame: DataFrame, agg_expr: Column) -> Column:
    """Return an aggregate over all of `frame` as a scalar subquery."""
    return frame.agg(agg_expr).scalar()


def _split_by_bloom_filter(
    frame: DataFrame, lookup: SizedFrame, keys: Sequence[str]
) -> tuple[DataFrame | None, DataFrame]:
    """Return (definite non-matches, candidate matches), or (None, `frame`) if a Bloom filter would not help."""
    if lookup.is_small:
        return None, frame
    key_hash = xxhash64(
        *(col(quoted(key)).try_cast(frame.schema[key].dataType) for key in keys)
    )
    bloom_filter = BloomFilter.within_limit(lookup.frame, key_hash, lookup.rows)
    return (
        (None, frame) if bloom_filter is None else bloom_filter.split(frame, key_hash)
    )


def _find_hot_key_hashes(frame: DataFrame, key_hash: Column) -> DataFrame | None:
    """Return the hashes of keys frequent enough to overload a task, or None if there are none.

    By definition there are at most ten hot keys per shuffle partition, which bounds the broadcast size.
    """
    spark = frame.sparkSession
    max_hot_keys = _HOT_KEYS_PER_TASK * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    hot_hashes = heavy_hitters(
        frame, key_hash, max_hot_keys, GROUP_ROWS_THRESHOLD.of(spark)
    )
    return (
        hot_hashes.frame.select(col("value").alias("_hot_hash"))
        if hot_hashes.rows
        else None
    )
