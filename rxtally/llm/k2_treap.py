"""A K2-treap (Brisaboa, de Bernardo, Konow and Navarro, 2014) with best-first search for the top-k columns.

The weighted points of a grid are stored in quadtrees. Each cell stores its maximum-weight point and partitions the rest
into four quadrants, so there is one cell per point and no cell's weight exceeds its parent's. Cells are stored in level
order without pointers: a four-bit mask records which quadrants exist, and children are located by rank (the number of
preceding set bits). Coordinates are relative to the cell, and weights are delta-encoded against the parent.

There are far more rows (vocabulary terms) than columns (a shard's documents), so each band of rows has its own tree.
Single-row cells continue to split by column, and their maxima are then upper bounds for a single term.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from rxtally.llm.arrays import (
    changes_to_offsets,
    lengths_to_offsets,
    offsets_to_run_ids,
    positions_within_runs,
    concat_ranges,
)

_BAND_BITS = 5
# Number of column ranges each query expands per iteration, highest upper bound first.
_TRAVERSAL_BATCH_SIZE = 128


class K2Treap(NamedTuple):
    """A treap stored as level-order arrays.

    Each cell has a child bitmask (`quadrants`), its point's relative coordinates (`rows`, `columns`), and a
    delta-encoded index (`drops`) into the sorted distinct weights (`scale`).
    """

    quadrants: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    drops: np.ndarray
    scale: np.ndarray


class RowQueries(NamedTuple):
    """Queries in CSR layout: query `q` has the `rows` and positive `factors` from `offsets[q]` to `offsets[q + 1]`."""

    offsets: np.ndarray
    rows: np.ndarray
    factors: np.ndarray


def build_treap(
    rows: np.ndarray, columns: np.ndarray, weights: np.ndarray, width: int
) -> K2Treap:
    """Build a treap from distinct points in a grid of `width` columns. Every row up to the last must have a point."""
    height = _tree_height(width)
    scale, weight_ranks = np.unique(weights, return_inverse=True)
    morton_codes = _spread_bits(
        rows % (1 << _BAND_BITS) << (height - _BAND_BITS)
    ) << 1 | _spread_bits(columns)
    morton_codes |= rows >> _BAND_BITS << 2 * height
    remaining = np.argsort(morton_codes)
    morton_codes, levels = morton_codes[remaining], []
    parents = parent_ranks = None
    while len(remaining):
        cells = morton_codes >> 2 * height
        cell_starts = changes_to_offsets(cells[1:] != cells[:-1])[:-1]
        max_indices = (
            np.maximum.reduceat(
                weight_ranks[remaining] << 32 | np.arange(len(remaining)), cell_starts
            )
            & 0xFFFFFFFF
        )
        points = remaining[max_indices]
        cells = cells[cell_starts]
        base_ranks = len(scale) - 1
        if levels:
            parent_indices = np.searchsorted(parents, cells >> 2)
            levels[-1][0][:] = np.bincount(
                parent_indices, 1 << (cells & 3), len(parents)
            )
            base_ranks = parent_ranks[parent_indices]
        parents = cells
        parent_ranks = weight_ranks[points]
        local_coords = rows[points] % (1 << max(_BAND_BITS - len(levels), 0)), columns[
            points
        ] % (1 << height)
        levels.append(
            (np.zeros(len(cells), np.int64), *local_coords, base_ranks - parent_ranks)
        )
        remaining = np.delete(remaining, max_indices)
        morton_codes = np.delete(morton_codes, max_indices)
        height = height - 1
    return K2Treap(*map(np.concatenate, zip(*levels)), scale)


class _Frontier(NamedTuple):
    """Unexpanded column ranges per query, each `2 ** height` wide, with an upper bound on its score.

    A range has `sizes` entries, one for each cell or point reached while traversing the query's `terms`. An entry is a
    cell index, or `~column` for a point in the term's row that is stored in an ancestor. `steps` is its weight rank.
    """

    queries: np.ndarray
    starts: np.ndarray
    heights: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    cells: np.ndarray
    steps: np.ndarray

    def take(self, mask: np.ndarray) -> "_Frontier":
        entry_mask = np.repeat(mask, self.sizes)
        return _Frontier(
            *(values[mask] for values in self[:5]),
            *(values[entry_mask] for values in self[5:])
        )


class TopKSearcher:
    """Finds the top-scoring columns, where a score is the sum of factor times weight over a query's rows."""

    def __init__(self, treap: K2Treap, width: int, queries: RowQueries):
        self.treap = treap
        self.queries = queries
        self.height = _tree_height(width)
        child_offsets = lengths_to_offsets(np.bitwise_count(treap.quadrants))
        self.first_child = (
            child_offsets[:-1] + len(treap.quadrants) - child_offsets[-1]
        ).astype(np.int32)
        self.ranges_opened = 0

    def search(
        self, query_ids: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (query ids, columns, exact scores) until no remaining column can reach its query's score threshold.

        The caller raises `thresholds` in place as results arrive, which prunes the rest of the search.
        """
        frontier = self._roots(query_ids)
        while len(frontier.queries):
            priority_order = np.lexsort((-frontier.bounds, frontier.queries))
            to_expand = np.zeros(len(priority_order), bool)
            to_expand[priority_order] = (
                positions_within_runs(frontier.queries[priority_order])
                < _TRAVERSAL_BATCH_SIZE
            )
            halves = list(self._halves(frontier.take(to_expand)))
            self.ranges_opened += int(to_expand.sum())
            for half in halves:
                is_hit = (half.heights == 0) & (half.bounds >= thresholds[half.queries])
                if is_hit.any():
                    yield half.queries[is_hit], half.starts[is_hit], half.bounds[is_hit]
            unexpanded = [
                (frontier, ~to_expand),
                *((half, half.heights > 0) for half in halves),
            ]
            candidates = (
                ranges.take(mask & (ranges.bounds >= thresholds[ranges.queries]))
                for ranges, mask in unexpanded
            )
            frontier = _Frontier(*map(np.concatenate, zip(*candidates)))

    def _roots(self, query_ids: np.ndarray) -> _Frontier:
        sizes = np.diff(self.queries.offsets)[query_ids]
        terms = concat_ranges(self.queries.offsets[query_ids], sizes).astype(np.int32)
        cells = (self.queries.rows[terms] >> _BAND_BITS).astype(np.int32)
        weight_ranks = len(self.treap.scale) - 1 - self.treap.drops[cells]
        root_ranges = np.zeros(len(query_ids), np.int32), np.full(
            len(query_ids), self.height, np.int32
        )
        return self._bounded(
            query_ids,
            *root_ranges,
            offsets_to_run_ids(lengths_to_offsets(sizes)),
            terms,
            cells,
            weight_ranks
        )

    def _halves(self, frontier: _Frontier) -> Iterator[_Frontier]:
        """Yield the left and right halves of each range, descending one tree level along each term's row."""
        treap = self.treap
        range_ids = offsets_to_run_ids(lengths_to_offsets(frontier.sizes))
        heights = frontier.heights[range_ids]
        is_cell = frontier.cells >= 0
        cells = np.maximum(frontier.cells, 0)
        row_bits = np.maximum(heights - (self.height - _BAND_BITS), 0)
        rows = self.queries.rows[frontier.terms] & ((1 << row_bits) - 1)
        columns = np.where(
            is_cell, frontier.starts[range_ids] + treap.columns[cells], ~frontier.cells
        )
        on_row = ~is_cell | (treap.rows[cells] == rows)
        point_sides = columns >> (heights - 1) & 1
        quadrants = treap.quadrants[cells] * is_cell
        left_mask = 1 << 2 * (rows << 1 >> row_bits)
        for side in (0, 1):
            matches = np.flatnonzero(
                np.column_stack(
                    (on_row & (point_sides == side), quadrants & left_mask << side > 0)
                )
            )
            sources = matches >> 1
            child_entries = np.flatnonzero(matches & 1)
            next_cells = ~columns[sources]
            weight_ranks = frontier.steps[sources]
            parents = sources[child_entries]
            sibling_offsets = np.bitwise_count(
                quadrants[parents] & ((left_mask[parents] << side) - 1)
            )
            next_cells[child_entries] = children = (
                self.first_child[cells[parents]] + sibling_offsets
            )
            weight_ranks[child_entries] -= treap.drops[children]
            half = (
                frontier.starts + (side << (frontier.heights - 1)),
                frontier.heights - 1,
            )
            yield self._bounded(
                frontier.queries,
                *half,
                range_ids[sources],
                frontier.terms[sources],
                next_cells,
                weight_ranks
            )

    def _bounded(
        self, query_ids, starts, heights, range_ids, terms, cells, weight_ranks
    ) -> _Frontier:
        """Build a frontier of the non-empty ranges and their score upper bounds.

        A term's first entry in a range is closest to the root, so it has the term's maximum weight in that range.
        """
        sizes = np.bincount(range_ids, minlength=len(query_ids))
        non_empty = sizes > 0
        contributions = self.queries.factors[terms] * self.treap.scale[weight_ranks]
        contributions[1:] *= (terms[1:] != terms[:-1]) | (
            range_ids[1:] != range_ids[:-1]
        )
        bounds = np.add.reduceat(
            contributions, lengths_to_offsets(sizes[non_empty])[:-1]
        )
        return _Frontier(
            query_ids[non_empty],
            starts[non_empty],
            heights[non_empty],
            bounds,
            sizes[non_empty],
            terms,
            cells,
            weight_ranks,
        )


def _tree_height(width: int) -> int:
    return max(_BAND_BITS, (width - 1).bit_length())


def _spread_bits(values: np.ndarray) -> np.ndarray:
    """Move bit `i` of each value to position `2 * i`. Uses a lookup table, so values must be small."""
    lookup = np.zeros(1, np.int64)
    for bit in range(int(values.max()).bit_length()):
        lookup = np.concatenate((lookup, lookup | 1 << 2 * bit))
    return lookup[values]
