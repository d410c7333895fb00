"""Sum counts by 64-bit hash using tree aggregation with a fixed fan-in, and return the totals to each sender.

Each sender range-partitions its sorted hashes into `fan` shards and emits one request row per shard. Senders are
bucketed into groups of `fan`, identified by the `team` column. The rows for one team and shard are merged into a list
about as long as a single sender's, which is partitioned into finer shards and forwarded to the next level. Once a
single team remains, its sums are the global totals and are propagated back down the tree.

Every level therefore shuffles `fan` rows per sender, regardless of the number of senders, and no group receives many
more than `fan` rows. This also prevents skew from hot keys: a hash shared by all senders is merged again at each level.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, lit, pmod, xxhash64

from rxtally.llm.arrays import changes_to_offsets, pack_numbers, unpack_numbers
from rxtally.llm.batches import iter_single_rows
from rxtally.llm.scratch import checkpoint_to_scratch, passing_step

# A request holds a sender's hashes for one `shard`. `whole` identifies the parent hash range that the sender covers.
REQUESTS = "sender long, whole long, shard long, hashes binary, counts binary"
_ANSWERS = "sender long, whole long, shard long, counts binary, types long"
_MERGED = (
    "team long, shard long, whole long, hashes binary, counts binary, "
    "places binary, senders array<long>, sizes array<long>"
)
_HASH, _COUNT = "<u8", "<i8"
_GROUPS_PER_TASK = 4


class Exchange(NamedTuple):
    """Responses to the input requests (`answers`) and responses at the root level (`top`).

    In `top`, the `types` column is the number of hashes in the shard with a positive total.
    """

    answers: DataFrame
    top: DataFrame


def partition_requests(
    sender: int, hashes: np.ndarray, counts: np.ndarray, whole: int, bits: int
) -> pa.RecordBatch:
    """Partition a sender's sorted, distinct hashes by their leading `bits` into one request per shard."""
    shards = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    shard_starts = changes_to_offsets(shards[1:] != shards[:-1])[:-1]
    return pa.record_batch(
        {
            "sender": np.full(len(shard_starts), sender),
            "whole": np.full(len(shard_starts), whole),
            "shard": shards[shard_starts],
            "hashes": [
                pack_numbers(chunk, _HASH)
                for chunk in np.split(hashes, shard_starts[1:])
            ],
            "counts": [
                pack_numbers(chunk, _COUNT)
                for chunk in np.split(counts, shard_starts[1:])
            ],
        }
    )


def unpack_responses(answers: pa.Table) -> np.ndarray:
    """Decode one sender's responses into total counts, in hash order."""
    return np.concatenate(_unpack_column(answers.sort_by("shard")["counts"], _COUNT))


def exchange_counts(
    requests: DataFrame, senders: int, fan_bits: int, bits: int
) -> Exchange:
    """Compute total counts for requests partitioned by their leading `bits` hash bits.

    `senders` is the number of senders per shard. The fan-in is `2 ** fan_bits`.
    """
    teams = math.ceil(senders / (1 << fan_bits))
    grouped_requests = _evenly_grouped(requests, max(teams, 1), bits)
    if teams <= 1:
        responses = checkpoint_to_scratch(
            grouped_requests.applyInArrow(_process_requests, _ANSWERS)
        )
        return Exchange(responses, responses)
    parent_bits = bits + min(fan_bits, (teams - 1).bit_length())
    with passing_step(grouped_requests.applyInArrow(_merge, _MERGED)) as merged:
        parent_requests = merged.select("team", "shard", "hashes", "counts").mapInArrow(
            partial(_forward_merged_requests, parent_bits), REQUESTS
        )
        parent_exchange = exchange_counts(parent_requests, teams, fan_bits, parent_bits)
        pending_groups = merged.drop("hashes", "counts").groupBy("team", "shard")
        responses = pending_groups.cogroup(
            parent_exchange.answers.groupBy("sender", "whole")
        ).applyInArrow(_distribute_responses, _ANSWERS)
        return Exchange(checkpoint_to_scratch(responses), parent_exchange.top)


def _evenly_grouped(requests: DataFrame, teams: int, bits: int) -> GroupedData:
    """Group requests and assign the groups to partitions round-robin. Hashing so few large groups would cause skew."""
    n_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = requests.withColumn(
        "team", pmod(xxhash64("sender", lit(bits)), lit(teams))
    )
    keyed_df = bucketed_df.withColumn(
        "group", (col("shard") * teams + col("team")).cast("int")
    )
    return keyed_df.repartitionById(
        max(n_partitions, (teams << bits) // _GROUPS_PER_TASK), "group"
    ).groupBy("group")


def _unpack_column(column: pa.ChunkedArray, kind: str) -> list[np.ndarray]:
    return [unpack_numbers(packed, kind) for packed in column.to_pylist()]


def _sum_counts_by_hash(
    requests: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return the distinct hashes, their summed counts, the inverse indices of the input hashes and request sizes."""
    request_hashes = _unpack_column(requests["hashes"], _HASH)
    hashes, inverse = np.unique(np.concatenate(request_hashes), return_inverse=True)
    sums = np.bincount(
        inverse, np.concatenate(_unpack_column(requests["counts"], _COUNT))
    ).astype(np.int64)
    return hashes, sums, inverse, list(map(len, request_hashes))


def _build_responses(
    group: pa.Table,
    senders: pa.Array,
    sizes: Iterable[int],
    totals: np.ndarray,
    types: int,
) -> pa.Table:
    chunks = np.split(totals, np.cumsum(sizes)[:-1])
    range_columns = {
        name: pa.repeat(group[name][0], len(chunks)) for name in ("whole", "shard")
    }
    counts = [pack_numbers(chunk, _COUNT) for chunk in chunks]
    return pa.table(
        {
            "sender": senders,
            **range_columns,
            "counts": counts,
            "types": np.full(len(chunks), types),
        }
    )


def _process_requests(requests: pa.Table) -> pa.Table:
    _, totals, inverse, sizes = _sum_counts_by_hash(requests)
    return _build_responses(
        requests, requests["sender"], sizes, totals[inverse], np.count_nonzero(totals)
    )


def _merge(requests: pa.Table) -> pa.Table:
    hashes, sums, inverse, sizes = _sum_counts_by_hash(requests)
    row = requests.select(["team", "shard", "whole"]).slice(0, 1).to_pylist()[0]
    row |= {
        "hashes": pack_numbers(hashes, _HASH),
        "counts": pack_numbers(sums, _COUNT),
        "places": pack_numbers(inverse),
    }
    return pa.Table.from_pylist(
        [row | {"senders": requests["sender"].to_pylist(), "sizes": sizes}]
    )


def _forward_merged_requests(
    bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for merged in iter_single_rows(batches):
        team, shard, hashes, counts = merged.to_pylist()[0].values()
        yield partition_requests(
            team,
            unpack_numbers(hashes, _HASH),
            unpack_numbers(counts, _COUNT),
            shard,
            bits,
        )


def _distribute_responses(merged: pa.Table, answers: pa.Table) -> pa.Table:
    totals = unpack_responses(answers)[unpack_numbers(merged["places"][0].as_py())]
    return _build_responses(
        merged, merged["senders"][0].values, merged["sizes"][0].as_py(), totals, 0
    )
