"""N-best search over a piece lattice: a forward Viterbi pass followed by a backward A* search (Nagata, 1994).

Nodes are byte boundaries and edges are pieces. A *word* here ends between any two adjacent bytes that never occur
together in a piece. Every path crosses that boundary, so a text's lattice is the concatenation of its word lattices,
and the forward pass runs once per distinct word, vectorised across all words.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np

from rxtally.llm.arrays import lengths_to_offsets
from rxtally.llm.piece_model import PieceModel

# Sentinel at each word's last node. This byte never occurs in UTF-8, so it terminates every match.
_STOP = 0xFF


class PieceTrie:
    """A trie of pieces stored as a byte transition table. State 0 is the root; a transition to 0 means no match."""

    def __init__(self, model: PieceModel):
        prefixes = sorted(
            {piece[:end] for piece in model.ids for end in range(len(piece) + 1)}
            | {b""}
        )
        states = {prefix: state for state, prefix in enumerate(prefixes)}
        self.next = np.zeros((256, len(states)), np.min_scalar_type(len(states)))
        transitions = [prefix[-1] for prefix in prefixes[1:]], [
            states[prefix[:-1]] for prefix in prefixes[1:]
        ]
        self.next[transitions] = np.arange(1, len(states))
        self.pieces = np.array(
            [model.ids.get(prefix, -1) for prefix in prefixes], np.int32
        )
        self.longest = max(map(len, prefixes))
        self.joins = np.zeros(1 << 16, bool)
        self.joins[
            [prefix[-2] << 8 | prefix[-1] for prefix in prefixes if len(prefix) > 1]
        ] = True
        # Never split inside a multi-byte character.
        self.joins.reshape(256, 256)[:, 0x80:0xC0] = True
        self.has_piece = np.zeros(0x110000, bool)
        self.has_piece[
            [ord(text) for text in map(bytes.decode, model.ids) if len(text) == 1]
        ] = True


class Lattice:
    """The lattices for a batch of valid UTF-8 words. The forward pass runs on construction.

    Word `w` spans nodes `firsts[w]` to `lasts[w]`. For each node, `forward` is the score of the best path to it,
    `last_piece` is the final piece of that path, and `regret` is the score gap to the second-best path.
    """

    def __init__(self, model: PieceModel, trie: PieceTrie, words: Sequence[bytes]):
        self.model, self.trie = model, trie
        offsets = lengths_to_offsets([len(word) for word in words])
        self.firsts = offsets[:-1] + np.arange(len(words))
        self.lasts = offsets[1:] + np.arange(len(words))
        text = b"".join(words)
        data = np.frombuffer(text, np.uint8)
        code_points = np.frombuffer(text.decode().encode("utf-32-le"), np.uint32)
        char_indices = np.cumsum(data & 0xC0 != 0x80) - 1
        self.needs_byte = np.insert(
            ~trie.has_piece[code_points][char_indices], offsets[1:], False
        )
        self.data = np.insert(data, offsets[1:], _STOP).tobytes()
        self.forward, self.regret = np.full(len(self.data), -np.inf), np.full(
            len(self.data), np.inf
        )
        self.last_piece = np.zeros(len(self.data), np.int32)
        self.forward[self.firsts] = 0
        for starts, ends, pieces in self._edges():
            self._relax(starts, ends, pieces)

    def _edges(self) -> Iterator[list[np.ndarray]]:
        """Yield the edges of all words, batched by end offset within the word, in ascending order."""
        data = np.frombuffer(self.data, np.uint8)
        cursors = self.firsts
        starts = ends = states = cursors[:0]
        while len(cursors := cursors[data[cursors] != _STOP]):
            starts, ends = np.concatenate((starts, cursors)), np.concatenate(
                (ends, cursors)
            )
            states = self.trie.next[data[ends], np.concatenate((states, cursors * 0))]
            active = states.nonzero()[0]
            starts, ends, states = starts[active], ends[active] + 1, states[active]
            pieces = self.trie.pieces[states]
            matched, fallback_starts = (pieces >= 0).nonzero()[0], cursors[
                self.needs_byte[cursors]
            ]
            fallback_edges = (
                fallback_starts,
                fallback_starts + 1,
                self.model.byte_ids[data[fallback_starts]],
            )
            yield [
                np.concatenate((arr[matched], extra))
                for arr, extra in zip((starts, ends, pieces), fallback_edges)
            ]
            cursors = cursors + 1

    def _relax(self, starts: np.ndarray, ends: np.ndarray, pieces: np.ndarray) -> None:
        scores = self.forward[starts] + self.model.scores[pieces]
        np.maximum.at(self.forward, ends, scores)
        losses = self.forward[ends] - scores
        tied = (losses == 0).nonzero()[0]
        np.maximum.at(self.last_piece, ends[tied], pieces[tied])
        selected = tied[self.last_piece[ends[tied]] == pieces[tied]]
        losses[selected] = self.regret[starts[selected]]
        np.minimum.at(self.regret, ends, losses)

    def best_paths(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated piece ids of every word's best path, and the per-word offsets into them."""
        lengths = np.diff(self.model.offsets)
        on_path = np.zeros(len(self.data), bool)
        nodes, first_nodes = self.lasts, self.firsts
        while len(nodes):
            on_path[nodes] = True
            nodes = nodes - lengths[self.last_piece[nodes]]
            active = nodes > first_nodes
            nodes = nodes[active]
            first_nodes = first_nodes[active]
        return self.last_piece[on_path], np.append(0, np.cumsum(on_path)[self.lasts])

    def paths(self, word_ids: Sequence[int]) -> Iterator[tuple[float, list[list[int]]]]:
        """Yield all paths through a word sequence, best first, as (score gap to the best path, piece ids per word).

        The search runs backwards, ranking each partial path by its own score plus the forward score of its current
        node. This heuristic is exact, so paths complete in order with no wasted expansions. Ties are broken LIFO.
        """
        spans = [
            (int(self.firsts[word_idx]), int(self.lasts[word_idx]))
            for word_idx in word_ids
        ]
        tiebreaker = count(0, -1)
        heap = [(0.0, next(tiebreaker), len(spans) - 1, spans[-1][1], None)]
        while heap:
            loss, _, word_idx, node, tail = heapq.heappop(heap)
            if node == spans[word_idx][0]:
                if word_idx == 0:
                    pieces: list[list[int]] = [[] for _ in spans]
                    while tail:
                        span_idx, piece, tail = tail
                        pieces[span_idx].append(piece)
                    yield loss, pieces
                    continue
                word_idx, node = word_idx - 1, spans[word_idx - 1][1]
            for start, piece in self._edges_into(node, spans[word_idx][0]):
                edge_loss = self.forward.item(node) - (
                    self.forward.item(start) + self.model.scores.item(piece)
                )
                heapq.heappush(
                    heap,
                    (
                        loss + edge_loss,
                        next(tiebreaker),
                        word_idx,
                        start,
                        (word_idx, piece, tail),
                    ),
                )

    def _edges_into(self, node: int, first_node: int) -> list[tuple[int, int]]:
        data, ids = self.data, self.model.ids
        starts = range(max(first_node, node - self.trie.longest), node)
        edges = [
            (start, ids[piece_bytes])
            for start in starts
            if (piece_bytes := data[start:node]) in ids
        ]
        if self.needs_byte[node - 1]:
            edges.append((node - 1, self.model.byte_ids.item(data[node - 1])))
        return edges
