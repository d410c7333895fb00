"""Encode texts into SentencePiece ids with their n-best segmentations, and decode ids back to text.

A segmentation's score is the sum of its piece scores, as in standard unigram encoding. BPE models use the same search,
with scores that favour early merges. The best BPE path always decodes losslessly, and for about 99% of words it matches
the result of applying the merges in order.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_prepend,
    arrow_udf,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
)

from rxtally.llm.arrays import lengths_to_offsets, concat_ranges, run_sums
from rxtally.llm.batches import ID_COLUMNS, annotate, carrying_any_names
from rxtally.llm.piece_lattice import Lattice, PieceTrie
from rxtally.llm.piece_model import PieceModel
from rxtally.llm.words import binary_array

_EDITS_TYPE = "array<struct<start: int, end: int, ids: array<int>>>"
_ENCODED_SCHEMA = (
    "ids array<int>, n_tokens long, score double, "
    f"alternatives array<struct<score: double, edits: {_EDITS_TYPE}>>, round_trip boolean"
)
_SLICE_BYTES, _DECODED_ROWS = 2 << 20, 256


@carrying_any_names
def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    n_best: int = 4,
    carry: Sequence[str] = ID_COLUMNS,
) -> DataFrame:
    """Add the best segmentation of each full text (`ids`, `n_tokens`, `score`) and the next best as `alternatives`.

    Each alternative has a score and a list of edits, each replacing the best ids from `start` to `end`. There are
    `n_best - 1` alternatives unless the text has fewer. Ties go to the path ending in the higher id. `round_trip` is
    true if the ids decode to the original text, which fails only for invalid UTF-8 (encoded as U+FFFD). Null or empty
    text has no ids and scores 0. Characters without a piece and literal space markers use byte fallback.
    Long spans with no guaranteed piece boundary, such as one repeated letter, are slow: about a minute per megabyte.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    return annotate(
        docs, Encoder(model, n_best), _ENCODED_SCHEMA, carry, slice_bytes=_SLICE_BYTES
    )


@carrying_any_names
def segmentations(encoded: DataFrame, carry: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """Explode `encode_pieces` output to one row per segmentation, with its 1-based `rank`, `score` and full `ids`."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit.start),
            edit.ids,
            F.slice(ids, edit.end + 1, size(ids) - edit.end),
        )

    best = struct("score", array().cast(_EDITS_TYPE).alias("edits"))
    paths = encoded.select(
        *carry,
        "ids",
        posexplode(array_prepend("alternatives", best)).alias("_place", "_path"),
    )
    ids = aggregate(reverse("_path.edits"), "ids", apply_edit)
    return paths.select(
        *carry, (col("_place") + 1).alias("rank"), "_path.score", ids.alias("ids")
    )


def decode_pieces(ids: Column | str, model: PieceModel) -> Column:
    """Decode a column of piece ids to text. Null arrays stay null; null ids and control pieces are skipped.

    Invalid UTF-8 is replaced with U+FFFD. An out-of-range id fails the job.
    """

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        texts = []
        for start in range(0, len(id_lists), _DECODED_ROWS):
            chunk = id_lists.slice(start, _DECODED_ROWS)
            offsets = lengths_to_offsets(
                pc.list_value_length(chunk).fill_null(0).to_numpy()
            )
            texts += [
                text.decode(errors="replace")
                for text in model.spell(chunk.flatten().to_numpy(), offsets)
            ]
        return pc.if_else(id_lists.is_valid(), pa.array(texts, pa.string()), None)

    return arrow_udf(decode_batch, "string")(array_compact(ids))


class Encoder:
    """Encodes batches of texts. The trie is built lazily in each task because it is far larger than the model."""

    def __init__(self, model: PieceModel, n_best: int):
        self.model = model
        self.n_best = n_best
        self.trie = None

    def __call__(self, texts: Sequence[bytes]) -> list:
        self.trie = self.trie or PieceTrie(self.model)
        word_ids, text_offsets, vocabulary = self._split(texts)
        lattice = Lattice(self.model, self.trie, vocabulary)
        pieces, piece_offsets = lattice.best_paths()
        lengths = np.diff(piece_offsets)[word_ids]
        ids = pieces[concat_ranges(piece_offsets[word_ids], lengths)]
        word_offsets = lengths_to_offsets(lengths)
        scores = run_sums(lattice.forward[lattice.lasts][word_ids], text_offsets)
        offsets = word_offsets[text_offsets]
        alternatives = []
        for start, end, offset, score in zip(
            text_offsets, text_offsets[1:], offsets, scores
        ):
            paths = self._next_best(
                lattice,
                word_ids[start:end],
                ids[offset:],
                word_offsets[start : end + 1] - offset,
            )
            alternatives.append(
                [
                    (score - loss, edits)
                    for loss, edits in islice(paths, self.n_best - 1)
                ]
            )
        round_trip = [
            decoded == text
            for decoded, text in zip(self.model.spell(ids, offsets), texts)
        ]
        return [
            pa.ListArray.from_arrays(offsets, ids),
            np.diff(offsets),
            scores,
            alternatives,
            round_trip,
        ]

    def _split(
        self, texts: Sequence[bytes]
    ) -> tuple[np.ndarray, np.ndarray, Sequence[bytes]]:
        """Split texts into dictionary-encoded words, returning the word ids, per-text offsets and distinct words."""
        inputs = [
            text and self.model.prefix + text.decode(errors="replace").encode()
            for text in texts
        ]
        data = np.frombuffer(b"".join(inputs), np.uint8)
        offsets = lengths_to_offsets([len(text) for text in inputs])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.trie.joins[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        return (
            words.indices.to_numpy(),
            np.searchsorted(boundaries, offsets),
            words.dictionary.to_numpy(False),
        )

    def _next_best(
        self, lattice: Lattice, words: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield `(loss, edits)` for one text's alternative segmentations, best first.

        Resegmenting a single word is itself a valid path, so the top `n` only involve the `n` lowest-regret words.
        """
        regrets = lattice.regret[lattice.lasts[words]]
        if not (top_k := min(self.n_best - 1, len(words))):
            return
        candidates = np.flatnonzero(
            regrets <= np.partition(regrets, top_k - 1)[top_k - 1]
        )
        positions = np.sort(
            candidates[np.argsort(regrets[candidates], kind="stable")[:top_k]]
        )
        spans = list(zip(offsets[positions].tolist(), offsets[positions + 1].tolist()))
        best_pieces = [ids[start:end].tolist() for start, end in spans]
        for loss, pieces in lattice.paths(words[positions]):
            if edits := [
                (*span, new)
                for span, old, new in zip(spans, best_pieces, pieces)
                if new != old
            ]:
                yield loss, edits
