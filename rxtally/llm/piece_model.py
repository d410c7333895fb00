"""Load a SentencePiece model's vocabulary into the structures used for lattice search and decoding."""

import os
from typing import NamedTuple

import numpy as np
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from rxtally.errors import MissingInputError
from rxtally.llm.arrays import lengths_to_offsets, concat_ranges
from rxtally.llm.words import binary_array
from rxtally.sources.files import escape_glob

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_SPACE_MARKER = "▁"
# Merge scores are quantised to multiples of this step, so that floating-point sums do not depend on summation order.
_SCORE_STEP = 2.0**-36


class PieceModel(NamedTuple):
    """A vocabulary where piece `i` is `spellings[offsets[i]:offsets[i + 1]]` in UTF-8, with space markers as spaces.

    `ids` maps the pieces that can match text to their ids. `byte_ids` is the byte fallback for characters without a
    piece of their own. `prefix` is prepended to every text, so that the first word is tokenised like any other.
    """

    spellings: np.ndarray
    offsets: np.ndarray
    scores: np.ndarray
    ids: dict[bytes, int]
    byte_ids: np.ndarray
    prefix: bytes

    def spell(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Decode each sequence of ids, delimited by `offsets`, to bytes."""
        if len(ids) and not (0 <= ids.min() and ids.max() < len(self.scores)):
            raise ValueError(f"piece ids must lie between 0 and {len(self.scores) - 1}")
        lengths = np.diff(self.offsets)[ids]
        decoded = binary_array(
            self.spellings[concat_ranges(self.offsets[ids], lengths)],
            lengths_to_offsets(lengths)[offsets],
        )
        return [text.removeprefix(self.prefix) for text in decoded.to_pylist()]


def load_piece_model(spark: SparkSession, path: str | None = None) -> PieceModel:
    """Load a model from a local path or a Spark-readable URL, defaulting to the model in `TOKENIZER_DIR`.

    The model must be lossless: byte fallback enabled and normalisation disabled. Unigram models use their log
    probabilities as scores, while BPE pieces are scored by the merges that build them.
    """
    if not path and "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"give a model's path, or set TOKENIZER_DIR to the folder of {DEFAULT_MODEL_FILE}"
        )
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    if "://" in path:
        file_row = spark.read.format("binaryFile").load(escape_glob(path)).first()
        processor = SentencePieceProcessor(model_proto=bytes(file_row.content))
    else:
        processor = SentencePieceProcessor(model_file=path)
    vocabulary, ids, byte_ids = [], {}, {}
    for piece_id in range(processor.get_piece_size()):
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            vocabulary.append(bytes.fromhex(piece[3:5]))
            byte_ids[vocabulary[-1][0]] = piece_id
        elif (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_unused(piece_id)
        ):
            vocabulary.append(processor.decode([piece_id]).encode())
        else:
            vocabulary.append(piece.replace(_SPACE_MARKER, " ").encode())
            ids[vocabulary[-1]] = piece_id
    probe = "A  ﬁ\n"
    normalised = processor.normalize(probe).replace(_SPACE_MARKER, " ")
    if len(byte_ids) < 256 or normalised not in (probe, f" {probe}"):
        raise ValueError(
            f"{path} is not a lossless model: it normalises text or has no byte fallback"
        )
    scores = np.array(
        [processor.get_score(piece_id) for piece_id in range(len(vocabulary))]
    )
    return PieceModel(
        np.frombuffer(b"".join(vocabulary), np.uint8),
        lengths_to_offsets([len(piece_bytes) for piece_bytes in vocabulary]),
        scores if _is_unigram(processor) else _compute_bpe_scores(ids, scores),
        ids,
        np.array([byte_ids[byte] for byte in range(256)], np.int32),
        normalised.removesuffix(probe).encode(),
    )


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Probe n-best encoding, which only unigram models support, as SentencePiece does not expose the model type."""
    try:
        processor.nbest_encode_as_ids("a", 1)
    except RuntimeError:
        return False
    return True


def _compute_bpe_scores(ids: dict[bytes, int], priorities: np.ndarray) -> np.ndarray:
    """Convert BPE priorities, which only define the merge order, into scores that can be summed along a path.

    A merge of rank r scores 1 / r^2, and a piece scores the sum of the merges that build it from single characters. An
    early merge thus outweighs the later ones that it rules out, so the best path nearly always follows the merge order.
    """
    ranks = 1 + np.searchsorted(np.sort(-priorities[list(ids.values())]), -priorities)
    merge_scores = (np.ceil(1 / ranks**2 / _SCORE_STEP) * _SCORE_STEP).tolist()
    totals: dict[bytes, float] = {}
    for piece in sorted(ids, key=len):
        splits = ((piece[:i], piece[i:]) for i in range(1, len(piece)))
        split_scores = [
            totals[left] + totals[right]
            for left, right in splits
            if left in totals and right in totals
        ]
        totals[piece] = (
            max(split_scores) + merge_scores[ids[piece]] if split_scores else 0.0
        )
    scores = np.zeros(len(priorities))
    scores[[ids[piece] for piece in totals]] = list(totals.values())
    return scores
