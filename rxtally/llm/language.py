"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by rotating each letter vector by its position
and multiplying the three (binding). A profile is the sum of the trigram vectors of a text or language (bundling), and
each text is assigned the language with the highest cosine similarity. Trigrams are weighted by the square root of their
count so that frequent ones do not dominate. The model is one vector per language, regardless of corpus size.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    isnotnull,
    posexplode,
    sort_array,
    sqrt,
    struct,
)

from rxtally.llm.arrays import lengths_to_offsets, offsets_to_run_ids, splitmix64
from rxtally.llm.batches import (
    ID_COLUMNS,
    annotate,
    carrying_any_names,
    map_slices,
    get_utf8_texts,
)

UNDETERMINED = "und"
# A trigram packs three code points into one integer; 0 marks a word boundary.
_CODE_POINT_BITS = 21
# Tile size: the number of texts and trigrams per matrix multiplication.
_TILE_TEXTS, _TILE_TRIGRAMS = 128, 512


class LanguagePrototypes(NamedTuple):
    """Language labels in alphabetical order, with one unit-length row vector per language."""

    languages: list[str]
    vectors: np.ndarray


def fit_prototypes(
    labelled: DataFrame, dimensions: int = 2048, max_languages: int = 1000
) -> LanguagePrototypes:
    """Fit one prototype per non-null `lang`. Texts without letters are ignored, and duplicate rows count each time.

    `dimensions` must be a multiple of 64. To bound the model size, more than `max_languages` labels raise an error.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")
    texts = labelled.where(isnotnull("lang")).select("lang", "text")
    counts = map_slices(
        texts, _count_trigrams_by_language, "lang string, trigram long, count long"
    )
    # Integer-valued weights sum exactly, so the prototypes do not depend on the partitioning.
    weights = counts.groupBy("lang", "trigram").agg(
        F.round(sqrt(F.sum("count")) * 16).alias("weight")
    )

    def compute_partial_profiles(batches):
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            columns = (labels.indices, batch["trigram"], batch["weight"])
            sums = _sum_trigram_vectors(
                *(column.to_numpy() for column in columns),
                len(labels.dictionary),
                dimensions,
            )
            yield pa.record_batch(
                {
                    "lang": labels.dictionary,
                    "part": pa.array(list(sums), pa.list_(pa.float64())),
                }
            )

    rows = (
        weights.mapInArrow(compute_partial_profiles, "lang string, part array<double>")
        .select("lang", posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "value")))["value"].alias(
                "vector"
            )
        )
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(rows) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    vectors = np.array([row.vector for row in rows]).reshape(len(rows), dimensions)
    return LanguagePrototypes([row.lang for row in rows], _normalise_rows(vectors))


@carrying_any_names
def identify_language(
    docs: DataFrame, prototypes: LanguagePrototypes, carry: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Add `lang_pred` and `score`, the cosine similarity of the full text to that language, clipped at 0.

    Null texts and texts without letters get `und` and 0, as do all texts if the model has no languages. Ties are
    broken alphabetically.
    """

    def predict_batch(texts):
        predictions = [
            prediction
            for start in range(0, len(texts), _TILE_TEXTS)
            for prediction in _predict_languages(
                texts[start : start + _TILE_TEXTS], prototypes
            )
        ]
        return list(zip(*predictions))

    return annotate(docs, predict_batch, "lang_pred string, score double", carry)


def _predict_languages(
    texts: Sequence[bytes], prototypes: LanguagePrototypes
) -> Iterator[tuple[str, float]]:
    text_ids, trigrams, counts = count_trigrams(texts)
    # Round the weights to integers so that float32 sums are exact and independent of order.
    weights = np.rint(np.sqrt(counts) * 16).astype(np.float32)
    profiles = _sum_trigram_vectors(
        text_ids, trigrams, weights, len(texts), prototypes.vectors.shape[1]
    )
    similarities = (_normalise_rows(profiles) @ prototypes.vectors.T).round(12)
    for has_letters, scores in zip(
        np.bincount(text_ids, minlength=len(texts)), similarities
    ):
        if has_letters and len(scores):
            yield prototypes.languages[scores.argmax()], min(
                max(scores.max(), 0.0), 1.0
            )
        else:
            yield UNDETERMINED, 0.0


def _count_trigrams_by_language(batch: pa.RecordBatch) -> list:
    labels = batch["lang"].dictionary_encode()
    texts = np.array(get_utf8_texts(batch), object)
    label_ids = labels.indices.to_numpy()
    counts_by_label = [
        count_trigrams([b" ".join(texts[label_ids == label_id])])
        for label_id in range(len(labels.dictionary))
    ]
    _, trigrams, counts = zip(*counts_by_label)
    trigram_label_ids = offsets_to_run_ids(
        lengths_to_offsets([len(group) for group in trigrams])
    )
    return [
        labels.dictionary.take(trigram_label_ids),
        np.concatenate(trigrams),
        np.concatenate(counts),
    ]


def count_trigrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, trigram, count) for lowercase trigrams centred on a letter. Non-letters are boundaries."""
    lowered = [text.decode(errors="replace").lower() for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *lowered, " "]).encode("utf-32-le"), np.uint32
    )
    distinct_codes = np.flatnonzero(np.bincount(code_points))
    alphabet = np.array(
        [0, *(code for code in distinct_codes.tolist() if chr(code).isalpha())]
    )
    radix = len(alphabet)
    code_to_id = np.zeros(distinct_codes[-1] + 1, np.int64)
    code_to_id[alphabet] = np.arange(radix)
    letter_ids = code_to_id[code_points]
    keys = offsets_to_run_ids(lengths_to_offsets([len(text) + 1 for text in lowered]))
    for shifted_ids in (letter_ids[:-2], letter_ids[1:-1], letter_ids[2:]):
        keys *= radix
        keys += shifted_ids
    keys, counts = np.unique(keys[letter_ids[1:-1] > 0], return_counts=True)
    trigrams = sum(
        alphabet[keys // radix**position % radix] << (_CODE_POINT_BITS * position)
        for position in range(3)
    )
    return keys // radix**3, trigrams, counts


def encode_code_points(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return each code point's random vector, packed 64 signs per word. A set bit means -1, so XOR multiplies."""
    n_words = dimensions // 64
    return splitmix64(code_points[:, None] * n_words + np.arange(n_words))


def _sum_trigram_vectors(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    weights: np.ndarray,
    n_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Compute the weighted sum of trigram vectors for each group."""
    distinct_trigrams, columns = np.unique(trigrams, return_inverse=True)
    tiles = columns // _TILE_TRIGRAMS
    profiles = np.zeros((n_groups, dimensions))
    for tile, entries in enumerate(
        np.split(np.argsort(tiles), np.cumsum(np.bincount(tiles)))[:-1]
    ):
        tile_trigrams = distinct_trigrams[
            tile * _TILE_TRIGRAMS : (tile + 1) * _TILE_TRIGRAMS
        ]
        packed_vectors = np.uint64(0)
        for position in range(3):
            code_points, letter_ids = np.unique(
                (tile_trigrams >> (_CODE_POINT_BITS * position))
                % (1 << _CODE_POINT_BITS),
                return_inverse=True,
            )
            packed_vectors = (
                packed_vectors
                ^ np.roll(
                    encode_code_points(code_points, dimensions), position, axis=1
                )[letter_ids]
            )
        tile_weights = np.zeros((n_groups, len(tile_trigrams)), weights.dtype)
        tile_weights[group_ids[entries], columns[entries] % _TILE_TRIGRAMS] = weights[
            entries
        ]
        profiles += tile_weights @ np.unpackbits(
            packed_vectors.view(np.uint8), axis=1
        ).astype(weights.dtype)
    return np.bincount(group_ids, weights, n_groups)[:, None] - 2 * profiles


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
