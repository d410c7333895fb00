"""Vectorised word tokenization for batches of UTF-8 texts."""

import string
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rxtally.llm.arrays import lengths_to_offsets

SPACE = ord(" ")


def make_translation_table(separators: str, lower: bool = True) -> bytes:
    """Build a byte translation table that maps the ASCII `separators` to spaces and, if `lower` is set, A-Z to a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if lower else table


WHITESPACE_TRANSLATION = make_translation_table(string.whitespace)
PUNCTUATION_TRANSLATION = make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


class TokenizedTexts(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`, and text `t` has the words from `offsets[t]` to `offsets[t + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def encoded(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words, returning each word's vocabulary index and the vocabulary."""
        boundaries = np.append(
            np.column_stack((self.starts, self.ends)), len(self.data)
        )
        words_and_gaps = binary_array(self.data, boundaries)
        words = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return words.indices.to_numpy(), words.dictionary


def split_words(texts: Sequence[bytes], translation: bytes) -> TokenizedTexts:
    """Tokenize the texts by applying the `translation` table and splitting on spaces."""
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(translation), np.uint8)
    is_word_byte = data != SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return TokenizedTexts(
        data,
        starts,
        ends,
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts])),
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy Arrow binary array holding the raw bytes of each run of `values` delimited by `offsets`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_numpy(False)),
        np.uint64,
        len(vocabulary),
    )
