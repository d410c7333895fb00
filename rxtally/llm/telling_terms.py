"""Term extraction for the toxicity scorer: all words of a text, plus the word prefixes that indicate toxicity.

An insult has many inflected forms, each too rare to be learned, whereas their shared prefix is common. Words are
lowercased runs of letters, digits and non-ASCII characters, and terms are identified by 64-bit hashes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, log, when

from rxtally.llm.arrays import offsets_to_run_ids
from rxtally.llm.batches import map_slices, get_utf8_texts
from rxtally.llm.block_max import SparseRows
from rxtally.llm.words import PUNCTUATION_TRANSLATION, hash_words, split_words

_PREFIX_LENGTHS = (4, 5, 6, 7)
# A discriminative term needs this minimum lift (frequency in toxic vs. clean examples) and G-test statistic. The G
# threshold corresponds to a p-value of about 0.001.
_MIN_LIFT, _MIN_G = 4, 11
# A long clean text can contain almost any term, so each term is also tested on the examples in which it is dense:
# those where it occurs at least once per this many words.
_DENSE_WORDS = 200


def count_terms(
    texts: Sequence[bytes], discriminative_terms: pa.Array
) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted hashes of all words and discriminative prefixes, and per-text counts indexed in that order."""
    offsets, word_ids, forms = _extract_word_forms(texts)
    is_term = pc.is_in(forms, discriminative_terms).to_numpy(False)
    is_term[: len(forms) // (len(_PREFIX_LENGTHS) + 1)] = True
    term_ids = np.full(len(forms), -1)
    hashes, term_ids[is_term] = np.unique(
        hash_terms(forms.filter(is_term)), return_inverse=True
    )
    return hashes, _build_term_count_matrix(offsets, word_ids, term_ids)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return the signed 64-bit hash that identifies each term."""
    return hash_words(terms.cast(pa.binary())).view(np.int64)


def select_discriminative_terms(examples: DataFrame) -> pa.Array:
    """Select the words (with a trailing space) and prefixes whose presence, or dense presence, predicts `toxic`."""

    def count_by_label(batch):
        offsets, word_ids, forms = _extract_word_forms(get_utf8_texts(batch))
        encoded = forms.dictionary_encode()
        counts = _build_term_count_matrix(
            offsets, word_ids, encoded.indices.fill_null(-1).to_numpy()
        )
        text_ids = offsets_to_run_ids(counts.offsets)
        is_toxic = batch["toxic"].to_numpy()[text_ids] == 1
        is_dense = counts.weights * _DENSE_WORDS >= np.diff(offsets)[text_ids]
        masks = (is_toxic, ~is_toxic, is_dense & is_toxic, is_dense & ~is_toxic)
        terms = encoded.dictionary
        return [
            terms,
            *(np.bincount(counts.terms[mask], minlength=len(terms)) for mask in masks),
        ]

    def log_likelihood(*cells: Column) -> Column:
        return sum(
            cell * log(greatest(cell, lit(1)) / greatest(sum(cells), lit(1)))
            for cell in cells
        )

    def g_statistic(toxic: Column, clean: Column) -> Column:
        split_log_likelihood = log_likelihood(toxic, clean) + log_likelihood(
            total_toxic - toxic, total_clean - clean
        )
        has_lift = toxic * total_clean >= _MIN_LIFT * clean * total_toxic
        return when(
            has_lift,
            2 * (split_log_likelihood - log_likelihood(total_toxic, total_clean)),
        )

    total_toxic, total_clean = map(
        lit,
        examples.agg(*(count_if(col("toxic") == label) for label in (1, 0))).first(),
    )
    schema = "term string, toxic long, clean long, dense_toxic long, dense_clean long"
    g_statistics = g_statistic(F.sum("toxic"), F.sum("clean")), g_statistic(
        F.sum("dense_toxic"), F.sum("dense_clean")
    )
    by_term = map_slices(
        examples.select("text", "toxic"), count_by_label, schema
    ).groupBy("term")
    selected_df = by_term.agg(greatest(*g_statistics).alias("g")).where(
        col("g") >= _MIN_G
    )
    return selected_df.toArrow()["term"].combine_chunks()


def _extract_word_forms(
    texts: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return per-text word offsets, word ids, and the vocabulary's forms: whole words, then each prefix length."""
    words = split_words(
        [text.decode(errors="replace").encode() for text in texts],
        PUNCTUATION_TRANSLATION,
    )
    word_ids, vocabulary = words.encoded()
    lowercased = pc.utf8_lower(vocabulary.cast(pa.string()))
    word_lengths = pc.utf8_length(lowercased)
    prefixes = [
        pc.if_else(
            pc.greater_equal(word_lengths, length),
            pc.utf8_slice_codeunits(lowercased, 0, length),
            None,
        )
        for length in _PREFIX_LENGTHS
    ]
    return (
        words.offsets,
        word_ids,
        pa.concat_arrays([pc.binary_join_element_wise(lowercased, "", " "), *prefixes]),
    )


def _build_term_count_matrix(
    offsets: np.ndarray, word_ids: np.ndarray, term_ids: np.ndarray
) -> SparseRows:
    """Count terms per text, given the term id of each word form (-1 if the form is not a term)."""
    text_keys = offsets_to_run_ids(offsets) << 32
    occurrences = []
    for form_term_ids in term_ids.reshape(len(_PREFIX_LENGTHS) + 1, -1):
        positions = np.flatnonzero((form_term_ids >= 0)[word_ids])
        occurrences.append(text_keys[positions] | form_term_ids[word_ids[positions]])
    keys, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    return SparseRows(
        np.searchsorted(keys >> 32, np.arange(len(offsets))), keys & 0xFFFFFFFF, counts
    )
