"""Find duplicate groups as connected components and select a canonical row for each."""

import math
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import checkpoint, measure, store_columnar
from rxtally.session import GROUP_ROWS_THRESHOLD

_ROW_COLUMN = "_row"
_BATCHES_PER_CONTRACTION = 25


def mark_canonical_rows(df: DataFrame, group_key: str, *order_by: Column) -> DataFrame:
    """Add `keep_id`, `group_size` and `kept`, which is true for exactly one row per group.

    The canonical row is the first by `order_by` and then `doc_id`, nulls last. Remaining ties are broken arbitrarily.
    Groups are aggregated rather than collected, so heavily skewed groups are safe.
    """
    numbered = store_columnar(df.withColumn(_ROW_COLUMN, monotonically_increasing_id()))
    sort_key = struct(*order_by, isnull("doc_id"), "doc_id", _ROW_COLUMN)
    canonical_rows = (
        numbered.groupBy(group_key)
        .agg(count("*").alias("_size"), F.min(sort_key).alias("_winner"))
        .where(col("_size") > 1)
    )
    is_singleton = isnull("_size")
    result_columns = {
        "keep_id": when(is_singleton, col("doc_id")).otherwise(col("_winner.doc_id")),
        "group_size": coalesce("_size", lit(1)),
        "kept": is_singleton | (col(_ROW_COLUMN) == col("_winner")[_ROW_COLUMN]),
    }
    return (
        join_lookup(numbered, measure(canonical_rows), [group_key])
        .withColumns(result_columns)
        .drop(_ROW_COLUMN, "_size", "_winner")
    )


def drop_duplicates(
    docs: DataFrame, find_duplicates: Callable[..., DataFrame]
) -> DataFrame:
    """Return the rows of `docs`, with all columns, that `find_duplicates(docs, carry=...)` marks as `kept`.

    Rows are matched on id and text hash, so ids may be null or repeated. If several rows share both and one of them
    is kept, the row whose JSON representation sorts first is returned.
    """
    join_keys = ["doc_id", "_text_hash"]
    rows = docs.select(
        struct("*").alias("_columns"),
        "doc_id",
        "text",
        xxhash64("text").alias("_text_hash"),
    )
    duplicate_keys = measure(
        find_duplicates(rows, carry=join_keys)
        .groupBy(*join_keys)
        .agg(bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay"))
        .where(~col("all_stay"))
        .drop("all_stay")
    )
    retained_rows = join_lookup(
        rows.drop("text"), duplicate_keys, join_keys, "anti"
    ).select("_columns")
    tied_keys = measure(duplicate_keys.frame.where("one_stays"))
    if not tied_keys.rows:
        return retained_rows.select("_columns.*")
    tied_groups = join_lookup(rows.drop("text"), tied_keys, join_keys, "semi").groupBy(
        *join_keys
    )
    deduplicated = tied_groups.agg(
        min_by("_columns", to_json("_columns")).alias("_columns")
    ).select("_columns")
    return retained_rows.union(deduplicated).select("_columns.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node in `edges` (`low` < `high`). A root is its component's minimum.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star. Each task
    contracts its local edges before every iteration. The edge count never grows, and the number of iterations scales
    with the logarithm of a component's size rather than with its diameter.
    """
    stars, changed = measure(edges.distinct()), True
    while stars.rows and changed:
        n_partitions = math.ceil(
            stars.rows / GROUP_ROWS_THRESHOLD.of(edges.sparkSession)
        )
        observation = Observation()
        contracted = checkpoint(
            stars.frame.coalesce(n_partitions).mapInArrow(
                _contract_edges, "low long, high long"
            )
        )
        relinked = _link_to_min_neighbour(contracted).observe(
            observation, count_if("moved").alias("links")
        )
        stars = measure(relinked.drop("moved"))
        changed = observation.get["links"] > 0
    return stars.frame.select(col("high").alias("node"), col("low").alias("root"))


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, a few batches at a time."""
    while batch_group := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            [edges["low"].to_numpy(), edges["high"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"low": nodes[roots], "high": nodes}).filter(
            nodes[roots] < nodes
        )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step, flagging changed edges as `moved`.

    Most edges of a large component share an endpoint, so both joins are lookups that avoid shuffling hot-key rows.
    """
    parents = measure(edges.groupBy("high").agg(F.min("low")).toDF("low", "parent"))
    large_star_edges = checkpoint(
        join_lookup(edges, parents, ["low"]).select(
            "high",
            coalesce("parent", "low").alias("low"),
            isnotnull("parent").alias("moved"),
        )
    )
    min_neighbours = measure(
        large_star_edges.groupBy("high").agg(F.min("low").alias("smallest"))
    )
    needs_relink = col("low") != col("smallest")
    return (
        join_lookup(large_star_edges, min_neighbours, ["high"])
        .groupBy(
            when(needs_relink, col("low")).otherwise(col("high")).alias("high"),
            col("smallest").alias("low"),
        )
        .agg(bool_or(col("moved") | needs_relink).alias("moved"))
    )
