"""Build a prefix trie over conversation turns and compute the bytes saved by deduplicating shared prefixes.

Conversations are sorted by their turn digests, so each node's members form a contiguous range that ends where the
longest common prefix (LCP) of adjacent rows is shorter than the node's depth. The bounds of each candidate prefix are
found independently by binary search in a sparse table over the LCP lengths. This needs no stack or loop over depths,
and node statistics are computed as differences of prefix sums.

The sorted rows are split into blocks of bounded size, regardless of node size. Only nodes on a block's first or last
path can span blocks. Their statistics are additive, so these few nodes are merged by aggregation. No text is shuffled.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from rxtally.llm.arrays import lengths_to_offsets, offsets_to_run_ids, concat_ranges
from rxtally.llm.batches import SLICE_BYTES, map_slices, iter_single_rows
from rxtally.llm.scratch import checkpoint_to_scratch
from rxtally.llm.sparse_table import SparseTable
from rxtally.llm.words import binary_array
from rxtally.operators.joins import join_lookup
from rxtally.operators.ordered import add_prefix_sums
from rxtally.operators.sizing import SizedFrame, broadcast_if_small, checkpoint, measure

_DIGEST_BYTES = 16
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_bytes")
_NUMERIC_COLUMNS = ("conv_id", "depth", "parent_conv_id", "first_member", *_SUM_COLUMNS)
_NODE_COLUMNS = (*_NUMERIC_COLUMNS, "turn_digest")
_PARTIAL_NODE_SCHEMA = ", ".join(f"{name} long" for name in _NUMERIC_COLUMNS) + (
    ", turn_digest binary, ended_ids array<long>, edge_key binary, parent_edge_key binary"
)
_ROWS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A conversation trie whose nodes are keyed by `depth` and `conv_id`, the smallest member id.

    `nodes` also has `parent_conv_id` (null at the root), `n_convs`, `n_children`, `n_leaves` (leaves in the subtree)
    and `saved_bytes`: the subtree's sum of the UTF-8 size of each node's last text times (`n_convs` - 1).
    `members` maps each `conv_id` to a `position`; a node covers `n_convs` positions starting at `first_member`.
    `endings` lists the conversations that end at each node as `ended_ids`, ascending, in chunks of bounded length.
    """

    nodes: DataFrame
    members: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_bytes: int = SLICE_BYTES
) -> PrefixTrie:
    """Build the prefix trie of the conversations in `turns` (integer `conv_id`, `turn`, `role`, `text`).

    Turns are compared by a 128-bit SHA-256 prefix of their full role and text, treating null as empty. They are ordered
    by `turn` (nulls first), then by that digest. Every row counts as a turn, including duplicates, but rows with a null
    `conv_id` are ignored. Any `conv_ids` without turns end at the root. If there are no conversations, the trie has no
    nodes. Other columns are not read.

    One conversation's digests must fit in a task. `block_bytes` bounds all other task data and does not affect results.
    """
    paths = (
        _build_paths(turns, conv_ids)
        .repartitionByRange("path", "conv_id")
        .sortWithinPartitions("path", "conv_id")
    )
    schema = "members long, conv_ids array<long>, sizes array<array<int>>, digests binary, last_path binary"
    packed = map_slices(paths, _pack_block, schema, block_bytes, measured="path")
    blocks = _with_block_context(
        checkpoint_to_scratch(packed.withColumn("block", monotonically_increasing_id()))
    )
    partial_nodes = checkpoint_to_scratch(
        blocks.mapInArrow(
            lambda batches: map(_build_block_nodes, iter_single_rows(batches)),
            _PARTIAL_NODE_SCHEMA,
        )
    )

    aggregations = (
        (F.sum if name in _SUM_COLUMNS else F.min)(name).alias(name)
        for name in (*_NODE_COLUMNS, "parent_edge_key")
    )
    boundary_nodes = measure(
        partial_nodes.where(isnotnull("edge_key"))
        .groupBy("edge_key")
        .agg(*aggregations)
    )
    nodes = (
        partial_nodes.where(isnull("edge_key"))
        .drop("ended_ids")
        .unionByName(boundary_nodes.frame)
    )
    members = blocks.select("start", posexplode("conv_ids").alias("place", "conv_id"))
    endings = _resolve_boundary_nodes(
        partial_nodes.where(size("ended_ids") > 0),
        boundary_nodes,
        "edge_key",
        "conv_id",
    )
    return PrefixTrie(
        _resolve_boundary_nodes(
            nodes, boundary_nodes, "parent_edge_key", "parent_conv_id"
        ).select(*_NODE_COLUMNS),
        members.select("conv_id", (col("start") + col("place")).alias("position")),
        endings.select("conv_id", "depth", "ended_ids"),
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the `role` and `text` of each node's last turn (null at the root), giving prefix-deduplicated conversations."""
    role, text, digest = _turn_content_columns()
    contents = turns.select(
        "conv_id",
        unhex(digest).alias("turn_digest"),
        role.alias("role"),
        text.alias("text"),
    )
    return nodes.join(contents.distinct(), ["conv_id", "turn_digest"], "left").select(
        *nodes.columns, "role", "text"
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with `ends_sha256`, the digest of the ascending, comma-separated ids that end at each node.

    A digest cannot be split across tasks, so each node's id chunks are hashed incrementally rather than collected.
    """
    node_keys = ["conv_id", "depth"]
    joined_ids = array_join(col("ended_ids").cast("array<string>"), ",").cast("binary")
    runs = (
        trie.endings.repartition(*node_keys)
        .sortWithinPartitions(*node_keys, col("ended_ids")[0])
        .select(*node_keys, joined_ids)
    )
    digests = runs.toDF(*node_keys, "ids").mapInArrow(
        _digest_runs, "conv_id long, depth long, ends_sha256 string"
    )
    digest_or_default = coalesce("ends_sha256", sha2(lit(""), 256))
    return trie.nodes.join(digests.hint("merge"), node_keys, "left").withColumn(
        "ends_sha256", digest_or_default
    )


def _turn_content_columns() -> tuple[Column, Column, Column]:
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    return (
        role,
        text,
        sha2(concat_ws(":", octet_length(role), role, text), 256).substr(
            1, 2 * _DIGEST_BYTES
        ),
    )


def _build_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return one row per conversation with its concatenated turn digests (`path`) and text byte lengths (`sizes`)."""
    _, text, digest = _turn_content_columns()
    step = struct("turn", digest.alias("digest"), octet_length(text).alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conv_ids is not None:
        steps = steps.unionByName(conv_ids.select("conv_id"), allowMissingColumns=True)
    return (
        steps.where(isnotnull("conv_id"))
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sort_array(collect_list("step")).alias("steps"))
        .select(
            "conv_id",
            unhex(array_join("steps.digest", "")).alias("path"),
            col("steps.size").alias("sizes"),
        )
    )


def _pack_block(batch: pa.RecordBatch) -> Sequence:
    paths = batch["path"].to_pylist()
    list_arrays = (
        pa.ListArray.from_arrays([0, len(batch)], batch[name])
        for name in ("conv_id", "sizes")
    )
    return [[len(batch)], *list_arrays, [b"".join(paths)], paths[-1:]]


def _with_block_context(blocks: DataFrame) -> DataFrame:
    """Add each block's start position and the last path of the previous block."""
    summaries = blocks.select("block", "members", "last_path")
    ends = checkpoint(
        add_prefix_sums(summaries, [], ["block"], {"end": col("members")})
    )
    starts = ends.select("block", (col("end") - col("members")).alias("start"))
    previous_paths = ends.select(
        col("end").alias("start"), col("last_path").alias("previous_path")
    )
    return blocks.join(
        broadcast_if_small(starts.join(previous_paths, "start", "left")), "block"
    )


def _common_prefix_lengths(digests: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the LCP length, in turns, of each pair of adjacent paths."""
    lengths = np.diff(offsets)
    min_lengths = np.minimum(lengths[:-1], lengths[1:])
    pair_offsets = lengths_to_offsets(min_lengths)
    mismatches = np.flatnonzero(
        digests[concat_ranges(offsets[:-2], min_lengths)]
        != digests[concat_ranges(offsets[1:-1], min_lengths)]
    )
    first_mismatches = np.append(mismatches, pair_offsets[-1])[
        np.searchsorted(mismatches, pair_offsets[:-1])
    ]
    return np.minimum(first_mismatches - pair_offsets[:-1], min_lengths)


def _build_block_nodes(block: pa.RecordBatch) -> pa.RecordBatch:
    """Build the nodes that have a member in this block, with partial statistics over the block's rows.

    Each conversation after a node's first adds a leaf if it diverges from the previous conversation, and saves the
    bytes of their common prefix starting at the node's own turn.
    """
    conv_ids = block["conv_ids"][0].values.to_numpy()
    sizes = block["sizes"][0].values
    previous_path = block["previous_path"][0]
    previous_digests = previous_path.as_py() or b""
    lengths = sizes.value_lengths().to_numpy().astype(np.int64)
    digests = np.frombuffer(
        previous_digests + block["digests"][0].as_py(), f"S{_DIGEST_BYTES}"
    )
    offsets = lengths_to_offsets(
        np.append(len(previous_digests) // _DIGEST_BYTES, lengths)
    )
    lcp = _common_prefix_lengths(digests, offsets)
    starts = offsets[1:-1]
    byte_offsets = lengths_to_offsets(
        np.append(np.zeros(offsets[1], np.int64), sizes.flatten().to_numpy())
    )
    cum_branches = lengths_to_offsets(lcp < np.diff(offsets)[:-1])
    cum_shared_bytes = lengths_to_offsets(
        byte_offsets[starts + lcp] - byte_offsets[starts]
    )

    # A row's candidate prefixes range from its LCP with the previous row to its full path.
    min_depths = np.append(0, lcp[1:])
    candidate_offsets = lengths_to_offsets(lengths - min_depths + 1)
    row_ids = offsets_to_run_ids(candidate_offsets)
    depths = concat_ranges(min_depths, lengths - min_depths + 1)
    lcp_table = SparseTable(np.concatenate(([-1], lcp[1:], [-1])))
    lefts = lcp_table.previous_below(row_ids, depths)
    rights = lcp_table.next_below(row_ids + 1, depths)
    min_conv_ids = SparseTable(conv_ids).minimum(lefts, rights)

    # The candidate from a range's first row represents the node; the preceding candidate represents its parent.
    representatives = candidate_offsets[lefts] + depths - min_depths[lefts]
    nodes = np.flatnonzero(lefts == row_ids)
    left = lefts[nodes]
    right = rights[nodes]
    depth = depths[nodes]
    starts_in_block = (left > 0) | (depth > (lcp[0] if previous_path.is_valid else -1))
    tail_start = left + starts_in_block
    turn_index = starts[left] + np.maximum(depth - 1, 0)
    ancestor_bytes = byte_offsets[turn_index] - byte_offsets[starts[left]]
    ended_counts = np.bincount(
        representatives[candidate_offsets[1:] - 1], minlength=len(row_ids)
    )[nodes]
    edge_keys = pa.array(
        [
            *_iter_prefix_keys(digests[starts[0] : offsets[2]]),
            *_iter_prefix_keys(digests[starts[-1] :]),
        ]
    )
    is_interior = (lefts > 0) & (rights < len(conv_ids))
    edge_keys = edge_keys.take(
        pa.array(depths + (lefts > 0) * (lengths[0] + 1), mask=is_interior)
    )
    parents = pa.array(nodes - 1, mask=depth == 0)
    return pa.record_batch(
        {
            "conv_id": min_conv_ids[nodes],
            "depth": depth,
            "parent_conv_id": pa.array(min_conv_ids).take(parents),
            "first_member": left + block["start"][0].as_py(),
            "n_convs": right - left,
            "n_children": np.bincount(
                representatives[nodes[starts_in_block & (depth > 0)] - 1],
                minlength=len(row_ids),
            )[nodes],
            "n_leaves": starts_in_block
            + cum_branches[right]
            - cum_branches[tail_start],
            "saved_bytes": cum_shared_bytes[right]
            - cum_shared_bytes[tail_start]
            - (right - tail_start) * ancestor_bytes,
            "turn_digest": binary_array(
                digests[turn_index[depth > 0]], lengths_to_offsets(depth > 0)
            ).cast(pa.binary()),
            "ended_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(ended_counts), conv_ids
            ),
            "edge_key": edge_keys.take(nodes),
            "parent_edge_key": edge_keys.take(parents),
        }
    )


def _iter_prefix_keys(path: np.ndarray) -> Iterator[bytes]:
    """Yield a hash key for each prefix of a path, starting with the empty prefix. Keys are consistent across blocks."""
    hasher = hashlib.sha256()
    yield hasher.digest()
    for turn in range(len(path)):
        hasher.update(path[turn : turn + 1].tobytes())
        yield hasher.digest()


def _resolve_boundary_nodes(
    rows: DataFrame, boundary_nodes: SizedFrame, join_key: str, id_column: str
) -> DataFrame:
    """Where `join_key` refers to a block boundary node, set `id_column` to its smallest member id across all blocks."""
    lookup = boundary_nodes._replace(
        frame=boundary_nodes.frame.select(
            col("edge_key").alias(join_key), col("conv_id").alias(id_column)
        )
    )
    boundary_rows = join_lookup(
        rows.where(isnotnull(join_key)).drop(id_column), lookup, [join_key]
    )
    return rows.where(isnull(join_key)).unionByName(boundary_rows)


def _digest_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def compute_digest(runs: Iterator[tuple]) -> str:
        hasher = hashlib.sha256(next(runs)[2])
        for run in runs:
            hasher.update(b"," + run[2])
        return hasher.hexdigest()

    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_numpy(False).tolist() for column in batch.columns))
    )
    node_digests = (
        (*node_key, compute_digest(runs))
        for node_key, runs in groupby(rows, key=lambda row: row[:2])
    )
    while chunk := list(islice(node_digests, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk))), names=["conv_id", "depth", "ends_sha256"]
        )
