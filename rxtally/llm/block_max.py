"""Batched exact top-k dot product search over a block-max inverted index (Ding and Suel, 2011).

Rows are partitioned into blocks, and each posting list stores its maximum weight per block. These maxima give an upper
bound on a query's score in that block, so blocks whose bound is below the query's k-th best score are pruned.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from rxtally.llm.arrays import (
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_within_runs,
    concat_ranges,
    run_sums,
)

# Scores are quantised so that equal vectors tie exactly. A sort key packs the quantised score above the row ID bits.
_STEPS, _ROW_BITS = 1e10, 24
_ROW_MASK = (1 << _ROW_BITS) - 1
# Cost of accumulating one posting, relative to one multiply-add in a dense matrix product.
_POSTING_COST = 120
# These limit the size of in-memory matrices. Posting lists that are not densified are still scored.
_MOST_UNPACKED, _QUERIES_AT_ONCE = 1024, 128
# Any penalty gives a valid bound; this one suits unit vectors whose nearest neighbours have cosine similarity near 0.3.
_LENGTH_PENALTY = 0.15
# A block is searched in the first pass if its bound is at least this fraction of the query's highest bound.
_PROMISING_BLOCK_RATIO = 0.6


class SparseRows(NamedTuple):
    """CSR vectors with positive weights: row `r` has the `terms` and `weights` in `offsets[r]:offsets[r + 1]`."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = np.diff(self.offsets)[rows]
        indices = concat_ranges(self.offsets[rows], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.terms[indices], self.weights[indices]
        )

    def where(self, mask: np.ndarray) -> "SparseRows":
        return SparseRows(
            lengths_to_offsets(mask)[self.offsets], self.terms[mask], self.weights[mask]
        )

    def norms(self) -> np.ndarray:
        return np.sqrt(run_sums(self.weights**2, self.offsets))

    def unit(self) -> "SparseRows":
        return self._replace(
            weights=self.weights / np.repeat(self.norms(), np.diff(self.offsets))
        )


class Block(NamedTuple):
    """Inverted index over a subset of `rows`, whose maximum L2 norm is `longest`.

    Each of the sorted `terms` has a posting list of `places` (indices into `rows`) and `weights`.
    """

    rows: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray
    offsets: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    longest: float

    @classmethod
    def of(cls, row_ids: np.ndarray, vectors: SparseRows) -> "Block":
        """Build a block from row IDs and their vectors. Bounds are tightest when the vectors are similar."""
        term_order, (terms, lengths) = np.argsort(vectors.terms), np.unique(
            vectors.terms, return_counts=True
        )
        offsets = lengths_to_offsets(lengths).astype(np.int32)
        weights = vectors.weights[term_order]
        row_indices = offsets_to_run_ids(vectors.offsets)[term_order].astype(
            np.min_scalar_type(len(row_ids))
        )
        maxima = np.maximum.reduceat(weights, offsets[:-1])
        return cls(
            row_ids,
            terms.astype(np.int32),
            maxima,
            offsets,
            row_indices,
            weights,
            vectors.norms().max(),
        )

    def bounds(self, queries: SparseRows, maxima: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score, given the block's maximum weight for each query term.

        A row's norm is at most `longest`, which limits how many maxima it can reach at once. A Lagrangian relaxation of
        that constraint, penalising the squared norm, gives a second bound that is much tighter for long queries.
        """
        optimal_weights = np.minimum(maxima, queries.weights / (2 * _LENGTH_PENALTY))
        penalised_scores = run_sums(
            optimal_weights * (queries.weights - _LENGTH_PENALTY * optimal_weights),
            queries.offsets,
        )
        return np.minimum(
            run_sums(queries.weights * maxima, queries.offsets),
            penalised_scores + _LENGTH_PENALTY * self.longest**2,
        )

    def scores(self, queries: SparseRows) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each query batch's slice and its dot products with every row. Query terms are indices into `terms`.

        Long, frequently queried posting lists use a dense matrix product; the rest are accumulated per posting.
        """
        n_queries = len(queries.offsets) - 1
        n_rows = len(self.rows)
        lengths = np.diff(self.offsets)
        costs = (np.bincount(queries.terms, minlength=len(lengths)) - 1) * lengths
        dense_terms = np.flatnonzero(costs * _POSTING_COST > n_queries * n_rows)
        dense_terms = dense_terms[np.argsort(-costs[dense_terms])[:_MOST_UNPACKED]]
        posting_lists = SparseRows(self.offsets, self.places, self.weights).take(
            dense_terms
        )
        dense_postings = np.zeros((len(dense_terms), n_rows))
        dense_postings[
            offsets_to_run_ids(posting_lists.offsets), posting_lists.terms
        ] = posting_lists.weights
        columns = np.full(len(lengths), len(dense_terms))
        columns[dense_terms], lengths[dense_terms] = np.arange(len(dense_terms)), 0
        for start in range(0, n_queries, _QUERIES_AT_ONCE):
            offsets = queries.offsets[start : start + _QUERIES_AT_ONCE + 1]
            terms, weights = (
                values[offsets[0] : offsets[-1]]
                for values in (queries.terms, queries.weights)
            )
            query_indices = offsets_to_run_ids(offsets)
            dense_queries = np.zeros((len(offsets) - 1, len(dense_terms) + 1))
            dense_queries[query_indices, columns[terms]] = weights
            scores = dense_queries[:, :-1] @ dense_postings
            counts = lengths[terms]
            postings = concat_ranges(self.offsets[terms], counts)
            products = np.repeat(weights, counts)
            flat_indices = np.repeat(
                np.arange(0, scores.size, n_rows),
                np.diff(lengths_to_offsets(counts)[offsets - offsets[0]]),
            )
            flat_indices += self.places.take(postings, mode="wrap")
            products *= self.weights.take(postings, mode="wrap")
            scores += np.bincount(flat_indices, products, scores.size).reshape(
                scores.shape
            )
            yield slice(start, start + len(scores)), scores


class SearchResults(NamedTuple):
    """Each query's nearest rows (best first, padded with score 0) and the number of blocks it read."""

    rows: np.ndarray
    scores: np.ndarray
    blocks_read: np.ndarray


def cluster_similar_rows(sketches: np.ndarray, max_rows: int) -> Iterator[np.ndarray]:
    """Yield clusters of at most `max_rows` rows by repeatedly splitting their dense sketches on the principal axis."""
    stack = [np.arange(len(sketches))] if len(sketches) else []
    while stack:
        if len(rows := stack.pop()) <= max_rows:
            yield rows
            continue
        centred = sketches[rows] - sketches[rows].mean(axis=0)
        projections = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        split_index = np.clip(
            np.count_nonzero(projections < 0), len(rows) // 8 + 1, len(rows) * 7 // 8
        )
        stack += np.split(rows[np.argsort(projections, kind="stable")], [split_index])


def search_blocks(
    blocks: Sequence[Block], queries: SparseRows, k: int
) -> SearchResults:
    """Return the `k` rows with the largest positive dot product for each query, breaking ties by lowest row ID.

    The first pass searches the blocks with the highest bounds, which sets the score threshold for pruning the rest.
    """
    n_queries = len(queries.offsets) - 1
    is_query_term = np.bincount(queries.terms) > 0
    query_terms = np.flatnonzero(is_query_term).astype(np.int32)
    term_indices = lengths_to_offsets(is_query_term)[queries.terms]
    term_lookups = [find_sorted_indices(block.terms, query_terms) for block in blocks]
    bounds = np.zeros((len(blocks), n_queries), np.int64)
    for bound, block, term_lookup in zip(bounds, blocks, term_lookups):
        bound[:] = _encode_sort_keys(
            block.bounds(
                queries, np.append(block.maxima, 0)[term_lookup][term_indices]
            ),
            block.rows.min(),
        )
    top_keys = np.full((n_queries, k), _ROW_MASK)
    blocks_read = np.zeros(n_queries, np.int64)
    in_first_pass = bounds >= _PROMISING_BLOCK_RATIO * bounds.max(axis=0, initial=0)
    for pass_mask in (in_first_pass, ~in_first_pass):
        for block, term_lookup, bound, in_pass in zip(
            blocks, term_lookups, bounds, pass_mask
        ):
            active_indices = np.flatnonzero(in_pass & (bound > top_keys.min(axis=1)))
            blocks_read[active_indices] += 1
            if len(active_indices):
                active_queries = queries._replace(terms=term_indices).take(
                    active_indices
                )
                active_queries = active_queries._replace(
                    terms=term_lookup[active_queries.terms]
                )
                for batch_slice, scores in block.scores(
                    active_queries.where(active_queries.terms >= 0)
                ):
                    top_keys[active_indices[batch_slice]] = _merge_top_keys(
                        top_keys[active_indices[batch_slice]], scores, block.rows
                    )
    top_keys = -np.sort(-top_keys, axis=1)
    return SearchResults(
        _ROW_MASK - (top_keys & _ROW_MASK),
        (top_keys >> _ROW_BITS) / _STEPS,
        blocks_read,
    )


def find_sorted_indices(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `sorted_values`, or -1 if it is absent."""
    indices = np.searchsorted(sorted_values, targets)
    in_bounds = np.flatnonzero(indices < len(sorted_values))
    found = np.zeros(len(targets), bool)
    found[in_bounds] = sorted_values[indices[in_bounds]] == targets[in_bounds]
    return np.where(found, indices, -1).astype(np.int32)


def _encode_sort_keys(scores: np.ndarray, row_ids: np.ndarray) -> np.ndarray:
    return np.rint(scores * _STEPS).astype(np.int64) << _ROW_BITS | (
        _ROW_MASK - row_ids
    )


def _merge_top_keys(
    top_keys: np.ndarray, scores: np.ndarray, row_ids: np.ndarray
) -> np.ndarray:
    """Merge new scores into each query's top-k sort keys, encoding only those that could enter the top k."""
    k = top_keys.shape[1]
    thresholds = (top_keys.min(axis=1) >> _ROW_BITS) / _STEPS
    if len(row_ids) > k:
        thresholds[thresholds == 0] = np.partition(scores[thresholds == 0], -k, axis=1)[
            :, -k
        ]
    query_indices, row_indices = np.divmod(
        np.flatnonzero(scores > np.maximum(thresholds - 2 / _STEPS, 0)[:, None]),
        len(row_ids),
    )
    slots = positions_within_runs(query_indices)
    candidate_keys = np.zeros((len(top_keys), slots.max(initial=0) + 1), np.int64)
    candidate_keys[query_indices, slots] = _encode_sort_keys(
        scores[query_indices, row_indices], row_ids[row_indices]
    )
    return np.partition(np.hstack((top_keys, candidate_keys)), -k, axis=1)[:, -k:]
