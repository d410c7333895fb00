"""Labelling functions for text quality, and a label model that estimates their accuracies (Ratner et al., 2016)."""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rxtally.llm.arrays import offsets_to_run_ids, run_sums, splitmix64, sigmoid
from rxtally.llm.words import make_translation_table, split_words

GOOD, BAD = 1, -1
_CASE_SENSITIVE_TRANSLATION = make_translation_table(string.whitespace, lower=False)
(
    _LOWER,
    _UPPER,
    _NON_ASCII,
    _DIGIT,
    _PUNCTUATION,
    _EXCLAMATION,
    _SYMBOL,
    _ALL_CAPITALS,
) = (1 << bit for bit in range(8))
_CHARACTERS_BY_CLASS = {
    0: " ",
    _LOWER: string.ascii_lowercase,
    _UPPER: string.ascii_uppercase,
    _NON_ASCII: "".join(map(chr, range(128, 256))),
    _DIGIT: string.digits,
    _PUNCTUATION: ".,;:?'\"()-",
    _EXCLAMATION: "!",
}
_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                char_class
                for char_class, chars in _CHARACTERS_BY_CLASS.items()
                if chr(byte) in chars
            ),
            _SYMBOL,
        )
        for byte in range(256)
    ],
    np.uint8,
)


class WordFeatures(NamedTuple):
    """Per-word features for a batch of texts."""

    offsets: np.ndarray
    places: np.ndarray
    vocabulary: pa.Array
    classes: np.ndarray
    last_class: np.ndarray
    lengths: np.ndarray
    repeats_word: np.ndarray
    repeats_phrase: np.ndarray


class FeatureRatios(NamedTuple):
    """The word count of each text, and the fraction of its words that have each feature."""

    words: np.ndarray
    symbolic: np.ndarray
    letterless: np.ndarray
    capitals: np.ndarray
    exclaiming: np.ndarray
    stuttering: np.ndarray
    echoing: np.ndarray
    punctuated: np.ndarray
    short: np.ndarray
    plain: np.ndarray


# Each labelling function casts a fixed vote when its predicate is true, and abstains otherwise.
LABELLING_FUNCTIONS: dict[str, tuple[int, Callable[[FeatureRatios], np.ndarray]]] = {
    "full of symbols": (BAD, lambda ratios: ratios.symbolic > 0.25),
    "few real words": (
        BAD,
        lambda ratios: (ratios.letterless > 0.35) & (ratios.words >= 20),
    ),
    "shouting": (BAD, lambda ratios: (ratios.capitals > 0.5) & (ratios.words >= 4)),
    "exclaiming": (BAD, lambda ratios: (ratios.exclaiming > 0.3) & (ratios.words >= 4)),
    "stuttering": (BAD, lambda ratios: (ratios.stuttering > 0.3) & (ratios.words >= 6)),
    "repeats itself": (BAD, lambda ratios: ratios.echoing > 0.5),
    "no sentences": (
        BAD,
        lambda ratios: (ratios.punctuated < 0.02) & (ratios.words >= 100),
    ),
    "little plain text": (
        BAD,
        lambda ratios: (ratios.plain < 0.55) & (ratios.words >= 20),
    ),
    "plain words": (GOOD, lambda ratios: ratios.plain > 0.85),
    "sentences": (
        GOOD,
        lambda ratios: (ratios.punctuated > 0.04) & (ratios.plain > 0.7),
    ),
    "function words": (
        GOOD,
        lambda ratios: (ratios.short > 0.15) & (ratios.plain > 0.7),
    ),
    "varied": (
        GOOD,
        lambda ratios: (ratios.echoing < 0.1)
        & (ratios.plain > 0.7)
        & (ratios.words >= 20),
    ),
}


class LabelModel(NamedTuple):
    """The prior probability that a text is good, and the accuracy of each labelling function when it votes."""

    prior: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its row of votes."""
        odds = np.append(self.accuracies, self.prior) / (
            1 - np.append(self.accuracies, self.prior)
        )
        return sigmoid(votes @ np.log(odds[:-1]) + np.log(odds[-1]))


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, prior: float = 0.5, passes: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on the counts of distinct vote rows (1, -1, or 0 to abstain).

    No ground truth is needed: accuracies are estimated from agreement between overlapping labelling functions. Each is
    smoothed with pseudocounts of four correct votes out of five, which also defines the accuracy of a function that
    always abstains. The `prior` is fixed rather than learned, to avoid the degenerate solution in which every text is
    good and every negative vote is wrong.
    """
    model = LabelModel(prior, np.full(votes.shape[1], 0.8))
    for _ in range(passes):
        expected_good = counts * model.posterior(votes)
        expected_correct = expected_good @ (votes == GOOD) + (
            counts - expected_good
        ) @ (votes == BAD)
        model = LabelModel(prior, (expected_correct + 4) / (counts @ (votes != 0) + 5))
    return model


def extract_word_features(texts: Sequence[bytes]) -> WordFeatures:
    """Extract features of whitespace-delimited words. A phrase is a word trigram, and repeats are detected per text."""
    words = split_words(
        [text.decode(errors="replace").encode() for text in texts],
        _CASE_SENSITIVE_TRANSLATION,
    )
    word_ids, vocabulary = words.encoded()
    byte_classes = _CLASS_OF_BYTE[words.data]
    is_uppercase = pc.utf8_is_upper(vocabulary.cast(pa.string())).to_numpy(False)[
        word_ids
    ]
    text_word_keys = offsets_to_run_ids(words.offsets) << 32 | word_ids
    position_in_text = np.arange(len(word_ids)) - np.repeat(
        words.offsets[:-1], np.diff(words.offsets)
    )
    trigram_hashes = splitmix64(text_word_keys)
    for lag in (1, 2):
        trigram_hashes = splitmix64(
            trigram_hashes + np.roll(text_word_keys, lag).astype(np.uint64)
        )
    repeats_phrase = position_in_text >= 2
    repeats_phrase[np.unique(trigram_hashes, return_index=True)[1]] = False
    return WordFeatures(
        words.offsets,
        word_ids,
        vocabulary,
        np.bitwise_or.reduceat(byte_classes, words.starts)
        | is_uppercase * _ALL_CAPITALS,
        byte_classes[words.ends - 1],
        words.ends - words.starts,
        (word_ids == np.roll(word_ids, 1)) & (position_in_text >= 1),
        repeats_phrase,
    )


def compute_vote_bitmasks(features: WordFeatures) -> np.ndarray:
    """Return a bitmask per text, with one bit set for each labelling function that votes on it."""
    word_counts = np.diff(features.offsets)
    has_symbol = features.classes & _SYMBOL > 0
    has_exclamation = features.classes & _EXCLAMATION > 0
    has_no_letters = features.classes & (_LOWER | _UPPER | _NON_ASCII) == 0
    is_all_caps = (features.classes & _ALL_CAPITALS > 0) & (features.lengths > 2)
    is_plain = ~(has_symbol | has_no_letters | is_all_caps | features.repeats_word)
    masks = (
        has_symbol,
        has_no_letters,
        is_all_caps,
        has_exclamation,
        features.repeats_word,
        features.repeats_phrase,
    )
    masks += (
        features.last_class & (_PUNCTUATION | _NON_ASCII) > 0,
        is_plain & (features.lengths <= 3),
        is_plain,
    )
    ratios = FeatureRatios(
        word_counts,
        *(
            run_sums(mask, features.offsets) / np.maximum(word_counts, 1)
            for mask in masks
        )
    )
    return sum(
        predicate(ratios).astype(np.int64) << bit
        for bit, (_, predicate) in enumerate(LABELLING_FUNCTIONS.values())
    )


def decode_vote_bitmasks(bitmasks: np.ndarray) -> np.ndarray:
    """Decode bitmasks from `compute_vote_bitmasks` into a vote matrix with one row per bitmask."""
    return (bitmasks[:, None] >> np.arange(len(LABELLING_FUNCTIONS)) & 1) * np.array(
        [vote for vote, _ in LABELLING_FUNCTIONS.values()]
    )
