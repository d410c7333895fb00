"""Batch BM25 search over a K2-treap index, using integer arithmetic.

The index is a table with one row per document shard, built without shuffling the texts. A shard's treap stores the
impact score of each term-document pair. Queries are sent to the shards, and only document frequencies and each task's
top-k documents are shuffled.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    row_number,
    size,
    spark_partition_id,
    zeroifnull,
)
from pyspark.sql.types import StructType

from rxtally.llm.arrays import (
    changes_to_offsets,
    offsets_to_run_ids,
    pack_numbers,
    positions_within_runs,
    unpack_numbers,
)
from rxtally.llm.batches import (
    collect_distinct_chunks,
    map_slices,
    iter_single_rows,
    get_utf8_texts,
)
from rxtally.llm.k2_treap import TopKSearcher, K2Treap, RowQueries, build_treap
from rxtally.llm.scratch import checkpoint_to_scratch
from rxtally.llm.words import PUNCTUATION_TRANSLATION, split_words

_SHARD_SCHEMA = "doc_ids array<long>, terms binary, frequencies binary, " + ", ".join(
    f"{f} binary" for f in K2Treap._fields
)
# Queries traverse a treap in batches whose terms total about this many postings, which bounds search memory.
_POSTINGS_PER_BATCH = 1 << 20
# Fixed traversal overhead per term, measured in postings.
_PATH_POSTINGS = 32


class Bm25Params(NamedTuple):
    """BM25 parameters: term frequency saturation k1 in tenths and length normalisation b in hundredths."""

    k1_tenths: int = 12
    b_percent: int = 25

    def length_norms(
        self, doc_lengths: np.ndarray, documents: int, total_terms: int
    ) -> np.ndarray:
        """Return 1 - b + b * length / mean length in hundredths, rounded down. Uses Python ints to avoid overflow."""
        return np.array(
            [
                100 - self.b_percent + self.b_percent * n * documents // total_terms
                for n in doc_lengths.tolist()
            ]
        )

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return tf / (tf + k1 * norm) in millionths, rounded down."""
        return 10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)


def build_index(
    docs: DataFrame, scoring: Bm25Params = Bm25Params(), shard_bytes: int = 8 << 20
) -> DataFrame:
    """Index the terms of each `text` under its integer `doc_id`. The result can be saved and searched later.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Every row is a document,
    including duplicates and rows with a null id. Null texts and texts without terms are ignored, and an empty table
    gives an empty index. A text longer than `shard_bytes` gets its own shard. Other columns are not read.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")

    def count_docs_and_terms(batch: pa.RecordBatch) -> Sequence:
        offsets = split_words(get_utf8_texts(batch), PUNCTUATION_TRANSLATION).offsets
        return [[np.count_nonzero(np.diff(offsets))], offsets[-1:]]

    totals = (
        map_slices(
            texts.select("text"), count_docs_and_terms, "documents long, terms long"
        )
        .groupBy()
        .sum()
        .first()
    )
    return checkpoint_to_scratch(
        map_slices(
            texts,
            partial(_build_shard_index, scoring, *totals),
            _SHARD_SCHEMA,
            shard_bytes,
        )
    )


def search_index(
    index: DataFrame, queries: DataFrame, k: int = 20, part_bytes: int = 4 << 20
) -> DataFrame:
    """Return `item_id`, `rank`, `doc_id` and `score` of the top `k` documents for each query (`item_id`, `text`).

    The score sums impact times IDF over the query's terms, including repeats; IDF is ln((N + 1) / (df + 0.5)) in
    thousandths, rounded down. Only positive scores are returned, so a null query or one without known terms yields no
    rows. Ties are broken by ascending `doc_id`, nulls last. Queries are deduplicated, and different texts with the
    same id, null or not, are ranked separately. The result is exact regardless of sharding and query chunking.

    Queries are sized and split into chunks of about `part_bytes`, with one search pass over the index per chunk.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_df = queries.select("item_id", "text")
    schema = StructType.fromDDL("query long, doc_id long, score long").add(
        "item_id", query_df.schema["item_id"].dataType
    )
    documents = index.agg(zeroifnull(F.sum(size("doc_ids")))).first()[0]
    rankings = []
    for query_chunk in collect_distinct_chunks(query_df, part_bytes):
        search = partial(
            _search_shards,
            _compute_query_weights(index, query_chunk, documents),
            query_chunk["item_id"].combine_chunks(),
            k,
        )
        rankings.append(
            checkpoint_to_scratch(_merge_top_k(index.mapInArrow(search, schema), k))
        )
    return reduce(DataFrame.union, rankings)


class _WeightedQueries(NamedTuple):
    """Sparse query weights over the distinct `terms`.

    Each query-term pair has a query index (`owners`), an index into `terms` (`places`) and an integer weight
    (`factors`).
    """

    terms: pa.Array
    owners: np.ndarray
    places: np.ndarray
    factors: np.ndarray


class _TopKCollector:
    """Tracks a task's top `k` documents for each query, and the minimum score a new candidate must reach."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.floors = np.ones(n_queries, np.int64)
        self.rows = pa.table(
            dict.fromkeys(("query", "doc_id", "score"), pa.array([], pa.int64()))
        )

    def offer(self, queries: np.ndarray, doc_ids: pa.Array, scores: np.ndarray) -> None:
        rows = pa.concat_tables(
            [self.rows, pa.table([queries, doc_ids, scores], schema=self.rows.schema)]
        )
        rows = rows.combine_chunks().sort_by(
            [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]
        )
        queries = rows["query"].to_numpy()
        scores = rows["score"].to_numpy()
        ranks = positions_within_runs(queries) + 1
        self.floors[queries[ranks == self.k]] = scores[ranks == self.k]
        self.rows = rows.filter(ranks <= self.k)


def _count_terms(
    texts: Sequence[bytes],
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct terms, and the text index, term index and term frequency of each text-term pair."""
    words = split_words(texts, PUNCTUATION_TRANSLATION)
    term_ids, terms = words.encoded()
    pairs, term_freqs = np.unique(
        offsets_to_run_ids(words.offsets) << 32 | term_ids, return_counts=True
    )
    return terms, pairs >> 32, pairs & 0xFFFFFFFF, term_freqs


def _build_shard_index(
    scoring: Bm25Params, documents: int, all_terms: int, batch: pa.RecordBatch
) -> Sequence:
    """Build the index row for one shard.

    Treap rows are sorted by document frequency and columns by document length, so that points in a cell have similar
    impacts and the cell's maximum is a tight upper bound.
    """
    terms, text_ids, term_ids, term_freqs = _count_terms(get_utf8_texts(batch))
    if not len(terms):
        return [[]] * (3 + len(K2Treap._fields))
    doc_lengths = np.bincount(text_ids, term_freqs).astype(np.int64)
    doc_freqs = np.bincount(term_ids)
    by_length = np.argsort(-doc_lengths, kind="stable")
    by_frequency = np.argsort(-doc_freqs, kind="stable")
    impacts = scoring.impacts(
        term_freqs, scoring.length_norms(doc_lengths, documents, all_terms)[text_ids]
    )
    doc_ids = batch["doc_id"].take(by_length[: np.count_nonzero(doc_lengths)])
    treap = build_treap(
        np.argsort(by_frequency)[term_ids],
        np.argsort(by_length)[text_ids],
        impacts,
        len(doc_ids),
    )
    vocabulary = b" ".join(terms.take(by_frequency).to_numpy(False))
    packed = (vocabulary, *map(pack_numbers, (doc_freqs[by_frequency], *treap)))
    return [
        pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        *([content] for content in packed),
    ]


def _find_terms(
    shard: pa.RecordBatch, query_terms: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the index in `query_terms`, treap row and document frequency of each query term found in the shard."""
    term_ids = pc.index_in(
        pc.split_pattern(shard["terms"].cast(query_terms.type), " ").values, query_terms
    )
    rows = np.flatnonzero(term_ids.is_valid().to_numpy(False))
    return (
        term_ids.drop_null().to_numpy(),
        rows,
        unpack_numbers(shard["frequencies"][0].as_py())[rows],
    )


def _compute_query_weights(
    index: DataFrame, query_chunk: pa.Table, documents: int
) -> _WeightedQueries:
    terms, query_ids, term_ids, term_freqs = _count_terms(get_utf8_texts(query_chunk))

    def sum_doc_freqs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(len(terms), np.int64)
        for shard in iter_single_rows(batches):
            matched_terms, _, shard_doc_freqs = _find_terms(shard, terms)
            doc_freqs[matched_terms] += shard_doc_freqs
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "held": doc_freqs[doc_freqs > 0]}
        )

    idf = np.zeros(len(terms), np.int64)
    partial_counts = index.select("terms", "frequencies").mapInArrow(
        sum_doc_freqs, "term long, held long"
    )
    for term_id, doc_freq in partial_counts.groupBy("term").sum("held").collect():
        idf[term_id] = math.floor(
            1000 * math.log((2 * documents + 2) / (2 * doc_freq + 1))
        )
    return _WeightedQueries(terms, query_ids, term_ids, term_freqs * idf[term_ids])


def _search_shards(
    queries: _WeightedQueries,
    item_ids: pa.Array,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top `k` documents per query for a task's shards. Score thresholds carry over to prune later shards."""
    collector = _TopKCollector(len(item_ids), k)
    for shard in iter_single_rows(batches):
        rows, postings = np.zeros((2, len(queries.terms)), np.int32)
        matched_terms, matched_rows, doc_freqs = _find_terms(shard, queries.terms)
        rows[matched_terms], postings[matched_terms] = (
            matched_rows,
            doc_freqs + _PATH_POSTINGS,
        )
        is_active = (postings[queries.places] > 0) & (queries.factors > 0)
        if not is_active.any():
            continue
        query_ids = queries.owners[is_active]
        term_ids = queries.places[is_active]
        doc_ids = shard["doc_ids"][0].values
        row_queries = RowQueries(
            np.searchsorted(query_ids, np.arange(len(item_ids) + 1)),
            rows[term_ids],
            queries.factors[is_active],
        )
        treap = K2Treap(
            *(unpack_numbers(shard[name][0].as_py()) for name in K2Treap._fields)
        )
        searcher = TopKSearcher(treap, len(doc_ids), row_queries)
        batch_ids = (
            np.bincount(query_ids, postings[term_ids]).cumsum() // _POSTINGS_PER_BATCH
        )
        for query_batch in np.split(
            np.arange(len(batch_ids)),
            changes_to_offsets(batch_ids[1:] != batch_ids[:-1])[1:-1],
        ):
            for hit_query_ids, columns, scores in searcher.search(
                query_batch, collector.floors
            ):
                collector.offer(hit_query_ids, doc_ids.take(columns), scores)
    yield from collector.rows.append_column(
        "item_id", item_ids.take(collector.rows["query"])
    ).to_batches()


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge per-task results into the top `k` in two stages, so that no task receives all of a query's candidates."""
    order_by = desc("score"), asc_nulls_last("doc_id")
    n_partitions = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates = candidates.withColumn(
        "heat", spark_partition_id() % math.isqrt(n_partitions)
    )
    for keys in (["query", "heat"], ["query"]):
        ranked = candidates.withColumn(
            "rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        candidates = ranked.where(col("rank") <= k)
    return candidates.select("item_id", "rank", "doc_id", "score")
