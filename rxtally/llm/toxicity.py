"""Score toxicity by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Every word of a text is a term, weighted by its count times 1 + ln((N + 1) / (df + 1)), where N and df count all
documents. Toxicity depends on only a few words, so plain TF-IDF neighbours would merely share a topic. Discriminative
words and prefixes, selected from the labels, are therefore upweighted; no term is dropped. Votes are weighted by
inverse distance and converted to probabilities by Platt scaling, fitted on leave-one-out votes (Platt, 1999).

The corpus vocabulary is unbounded, so only the examples' terms are broadcast with the index. They determine the
neighbour ranking. A text's other terms only increase its vector norm, and their frequencies are looked up with a join.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    monotonically_increasing_id,
    octet_length,
    rint,
    sqrt,
    transform,
    try_divide,
    xxhash64,
    zeroifnull,
)

from rxtally.llm.arrays import lengths_to_offsets, offsets_to_run_ids, sigmoid
from rxtally.llm.batches import (
    ID_COLUMNS,
    annotate,
    carrying_any_names,
    map_slices,
    get_utf8_texts,
)
from rxtally.llm.block_max import (
    Block,
    SparseRows,
    cluster_similar_rows,
    find_sorted_indices,
    search_blocks,
)
from rxtally.llm.sampling import in_hash_sample
from rxtally.llm.scratch import repartition_for_fan_out, checkpoint_to_scratch
from rxtally.llm.telling_terms import (
    count_terms,
    hash_terms,
    select_discriminative_terms,
)
from rxtally.operators.joins import join_lookup
from rxtally.operators.sizing import SizedFrame, measure

# Smoothing term added to a distance before it is inverted, so that an identical example does not dominate the vote.
_NEAREST_DISTANCE = 0.05
# Larger search batches mean that a block's long posting lists are unpacked less often.
_SLICE_BYTES = 4 << 20
# Examples are clustered into blocks by a hashed sketch of their term counts, which their most frequent words dominate.
_BLOCK_ROWS, _SKETCH_WIDTH = 2048, 128
_NEIGHBOURS_TYPE = "array<struct<doc_id: long, toxic: int, similarity: double>>"
_SEARCH_RESULT_SCHEMA = f"nearest {_NEIGHBOURS_TYPE}, indexed_norm double, other_terms array<long>, other_counts array<int>"
# Estimated size of one document frequency row in a broadcast hash table.
_FREQUENCY_ROW_BYTES = 256


class ExampleIndex(NamedTuple):
    """Inverted index of the examples: sorted `terms`, their `weights`, posting `blocks`, and per-example metadata."""

    terms: np.ndarray
    weights: np.ndarray
    blocks: list[tuple]
    keys: np.ndarray
    doc_ids: np.ndarray
    labels: np.ndarray


class ToxicityModel(NamedTuple):
    """Fitted model: the broadcast index, corpus size, document `frequencies`, and calibration slope and intercept."""

    telling: pa.Array
    index: Broadcast
    documents: int
    frequencies: SizedFrame
    neighbours: int
    calibration: tuple[float, float] = (0.0, 0.0)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_bytes: int = 96 << 20,
    num_neighbours: int = 15,
    emphasis: float = 3.0,
) -> ToxicityModel:
    """Index the labelled documents (`labels` has `doc_id` and `toxic`), and count document frequencies in all `docs`.

    The examples are whole labelled documents, sampled by hash: at most `max_examples`, with at most `max_bytes` of text
    in total, which bounds the index size. Null ids and labels are ignored. Identical texts are deduplicated, and
    conflicting labels resolve to toxic. The weights of discriminative terms are multiplied by `emphasis`; at 1, only
    whole words are used as terms.
    """
    examples = _sample_examples(docs, labels, max_examples, max_bytes)
    num_docs = docs.count()
    discriminative_terms = (
        pa.array([], pa.string())
        if emphasis == 1
        else select_discriminative_terms(examples)
    )
    frequencies = _compute_document_frequencies(docs, discriminative_terms)
    index = _build_example_index(
        examples,
        discriminative_terms,
        frequencies.frame.select("term", _idf(num_docs)),
        emphasis,
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(tuple(index))
    model = ToxicityModel(
        discriminative_terms, broadcast_index, num_docs, frequencies, num_neighbours
    )
    # All terms of an example are indexed, so these cosine similarities need no rescaling.
    votes = _add_nearest_neighbors(
        examples, model, ["key", "toxic"], leave_out=["key"]
    ).select("key", "toxic", _toxic_vote_share())
    _, true_labels, vote_shares = (
        column.to_numpy() for column in votes.toArrow().sort_by("key").columns
    )
    return model._replace(calibration=_calibrate(vote_shares, true_labels))


@carrying_any_names
def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    evidence: int = 3,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add `score` (toxicity probability), `predicted` (1 if `score` >= 0.5) and `evidence` (the nearest examples).

    Ties between examples are broken by ascending `doc_id`. A text that shares no word with any example, including null
    and empty texts, has no evidence and is scored as if all its neighbours were clean. Identical texts get identical
    results.
    """
    slope, intercept = model.calibration
    score = 1 / (1 + exp(-(slope * _toxic_vote_share() + intercept)))
    score_columns = score.alias("score"), (score >= 0.5).cast("int").alias("predicted")
    neighbours_df = _rescale_to_full_cosine(
        _add_nearest_neighbors(docs, model, carry), model
    )
    return neighbours_df.select(
        *carry, *score_columns, F.slice("nearest", 1, evidence).alias("evidence")
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    labelled = measure(
        labels.where(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max((col("toxic").cast("int") > 0).cast("int")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    id_hash = xxhash64("doc_id")
    sampled = (
        labelled.frame.where(in_hash_sample(id_hash, max_examples, labelled.rows))
        .orderBy(id_hash)
        .limit(max_examples)
    )
    texts = docs.select("doc_id", coalesce("text", lit("")).alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    deduplicated = texts.groupBy("text").agg(
        F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic")
    )
    examples = checkpoint_to_scratch(
        deduplicated.withColumns(
            {"key": xxhash64("text"), "size": octet_length("text")}
        )
    )
    # One `doc_id` can map to any number of texts, so the limits are enforced on the texts.
    candidates = (
        examples.where(col("size") <= max_bytes)
        .select("key", "size")
        .orderBy("key")
        .limit(max_examples)
    )
    within_budget = candidates.withColumn(
        "total", F.sum("size").over(Window.orderBy("key"))
    ).where(col("total") <= max_bytes)
    return checkpoint_to_scratch(
        repartition_for_fan_out(
            examples.join(broadcast(within_budget), "key", "semi"), "key"
        )
    )


def _compute_document_frequencies(
    docs: DataFrame, discriminative_terms: pa.Array
) -> SizedFrame:
    def count_docs_per_term(batch):
        hashes, counts = count_terms(get_utf8_texts(batch), discriminative_terms)
        return [hashes, np.bincount(counts.terms)]

    partial_counts = map_slices(
        docs.select("text"),
        count_docs_per_term,
        "term long, texts long",
        2 * _SLICE_BYTES,
    )
    frequencies = checkpoint_to_scratch(
        partial_counts.groupBy("term").agg(F.sum("texts").alias("texts"))
    )
    num_terms = frequencies.count()
    return SizedFrame(frequencies, num_terms, num_terms * _FREQUENCY_ROW_BYTES)


def _idf(num_docs: int) -> Column:
    return (1 + log((num_docs + 1) / (zeroifnull("texts") + 1))).alias("idf")


def _build_example_index(
    examples: DataFrame,
    discriminative_terms: pa.Array,
    idfs: DataFrame,
    emphasis: float,
) -> ExampleIndex:
    def vectorise(texts):
        hashes, counts = count_terms(texts, discriminative_terms)
        buckets = (
            offsets_to_run_ids(counts.offsets) * _SKETCH_WIDTH
            + hashes[counts.terms] % _SKETCH_WIDTH
        )
        sketches = np.sqrt(
            np.bincount(buckets, counts.unit().weights ** 2, len(texts) * _SKETCH_WIDTH)
        )
        list_arrays = (
            pa.ListArray.from_arrays(counts.offsets, values)
            for values in (hashes[counts.terms], counts.weights)
        )
        return [*list_arrays, list(sketches.astype(np.float32).reshape(len(texts), -1))]

    schema = "terms array<long>, counts array<int>, sketch array<float>"
    metadata_columns = ["key", "doc_id", "toxic"]
    vectors_df = checkpoint_to_scratch(
        annotate(examples, vectorise, schema, metadata_columns)
    )
    example_terms = vectors_df.select(explode("terms").alias("term")).distinct()
    vocabulary = (
        checkpoint_to_scratch(idfs.join(example_terms.hint("merge"), "term", "semi"))
        .toArrow()
        .sort_by("term")
    )
    terms = vocabulary["term"].to_numpy()
    weights = vocabulary["idf"].to_numpy() * np.where(
        np.isin(terms, hash_terms(discriminative_terms)), emphasis, 1
    )
    metadata = (
        vectors_df.select(*metadata_columns, "sketch")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("key", "ascending")])
    )

    def build_block(rows: np.ndarray) -> Block:
        """Build one block, collecting only that block's vectors to the driver."""
        keys = metadata["key"].take(rows)
        vectors = (
            vectors_df.where(f"key IN ({', '.join(map(str, keys))})")
            .select("key", "terms", "counts")
            .toArrow()
        )
        vectors = vectors.take(pc.index_in(keys, vectors["key"]))
        hashes, counts = (
            pc.list_flatten(vectors[name]).to_numpy() for name in ("terms", "counts")
        )
        offsets = lengths_to_offsets(pc.list_value_length(vectors["terms"]).to_numpy())
        term_ids = np.searchsorted(terms, hashes)
        return Block.of(
            rows, SparseRows(offsets, term_ids, counts * weights[term_ids]).unit()
        )

    clusters = cluster_similar_rows(
        pc.list_flatten(metadata["sketch"]).to_numpy().reshape(-1, _SKETCH_WIDTH),
        _BLOCK_ROWS,
    )
    # Long examples are similar to more texts, so scanning them first raises the pruning threshold fastest.
    blocks = sorted(
        map(build_block, clusters),
        key=lambda block: -len(block.places) / len(block.rows),
    )
    return ExampleIndex(
        terms,
        weights,
        list(map(tuple, blocks)),
        *(metadata[name].to_numpy() for name in metadata_columns),
    )


def _add_nearest_neighbors(
    docs: DataFrame,
    model: ToxicityModel,
    carry: Sequence[str],
    leave_out: Sequence[str] = (),
) -> DataFrame:
    """Add `nearest`, ranked by cosine over the indexed terms. `leave_out` may name a column of keys to exclude."""
    broadcast_index = model.index
    discriminative_terms = model.telling
    k = model.neighbours

    def search(texts, excluded_keys=None):
        index = ExampleIndex(*broadcast_index.value)
        hashes, counts = count_terms(texts, discriminative_terms)
        term_ids = find_sorted_indices(index.terms, hashes)[counts.terms]
        indexed = counts._replace(terms=term_ids).where(term_ids >= 0)
        unindexed = counts.where(term_ids < 0)
        indexed = indexed._replace(
            weights=indexed.weights * index.weights[indexed.terms]
        )
        rows, cosines, _ = search_blocks(
            [Block(*block) for block in index.blocks],
            indexed.unit(),
            k + len(leave_out),
        )
        is_neighbour = cosines > 0
        if excluded_keys is not None:
            is_neighbour &= index.keys[rows] != excluded_keys.to_numpy()[:, None]
            is_neighbour &= is_neighbour.cumsum(axis=1) <= k
        fields = {
            "doc_id": index.doc_ids[rows[is_neighbour]],
            "toxic": index.labels[rows[is_neighbour]],
        }
        nearest = pa.record_batch(
            fields | {"similarity": cosines[is_neighbour]}
        ).to_struct_array()
        unindexed_arrays = (
            pa.ListArray.from_arrays(unindexed.offsets, values)
            for values in (hashes[unindexed.terms], unindexed.weights)
        )
        return [
            pa.ListArray.from_arrays(
                lengths_to_offsets(is_neighbour.sum(axis=1)), nearest
            ),
            indexed.norms(),
            *unindexed_arrays,
        ]

    def search_deduplicated(texts):
        encoded = pa.array(texts, pa.large_binary()).dictionary_encode()
        return [
            pc.take(column, encoded.indices)
            for column in search(encoded.dictionary.to_pylist())
        ]

    return annotate(
        docs,
        search if leave_out else search_deduplicated,
        _SEARCH_RESULT_SCHEMA,
        carry,
        leave_out,
        _SLICE_BYTES,
    )


def _rescale_to_full_cosine(
    neighbours_df: DataFrame, model: ToxicityModel
) -> DataFrame:
    """Rescale cosine similarities computed over the indexed terms to account for each text's full vector norm."""
    neighbours_df = checkpoint_to_scratch(
        neighbours_df.withColumn("row", monotonically_increasing_id())
    )
    unindexed = neighbours_df.select(
        "row", inline(arrays_zip("other_terms", "other_counts"))
    ).toDF("row", "term", "count")
    # Round to fixed point so that the sum is order-independent and identical texts get identical results.
    squared_weight = rint((col("count") * _idf(model.documents)) ** 2 * 2**24)
    unindexed_sums = (
        join_lookup(unindexed, model.frequencies, ["term"])
        .groupBy("row")
        .agg((F.sum(squared_weight) / 2**24).alias("rest"))
    )
    norm_ratio = try_divide(
        "indexed_norm", sqrt(col("indexed_norm") ** 2 + zeroifnull("rest"))
    )
    rescaled = transform(
        "nearest",
        lambda neighbour: neighbour.withField(
            "similarity", neighbour.similarity * norm_ratio
        ),
    )
    return neighbours_df.join(
        checkpoint_to_scratch(unindexed_sums), "row", "left"
    ).withColumn("nearest", rescaled)


def _toxic_vote_share() -> Column:
    """Return the toxic share of the distance-weighted votes in `nearest`, or 0 if there are no neighbours."""

    def sum_votes(neighbours: Column) -> Column:
        weights = transform(
            neighbours,
            lambda neighbour: 1 / (1 - neighbour.similarity + _NEAREST_DISTANCE),
        )
        return aggregate(weights, lit(0.0), lambda total, weight: total + weight)

    toxic_neighbours = F.filter("nearest", lambda neighbour: neighbour.toxic == 1)
    return zeroifnull(
        try_divide(sum_votes(toxic_neighbours), sum_votes(col("nearest")))
    )


def _calibrate(vote_shares: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression of labels on vote shares. Two soft-labelled points keep it defined for any labels."""
    features = np.column_stack(
        (np.append(vote_shares, [0, 1]), np.ones(len(vote_shares) + 2))
    )
    targets = np.append(labels, [0.1, 0.9])
    coefficients = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(features @ coefficients)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + 1e-3 * np.eye(2)
        coefficients += np.clip(
            np.linalg.solve(hessian, features.T @ (targets - probabilities)), -4, 4
        )
    return float(coefficients[0]), float(coefficients[1])
