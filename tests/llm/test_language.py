from collections import Counter

import numpy as np
import pytest

from rxtally.llm import queries
from rxtally.llm.language import identify_language, fit_prototypes, encode_code_points
from tests.helpers import frame, values
from tests.llm.corpus import (
    SYLLABLES,
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_flipped_labels,
)

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (lang, generate_text(seed, 200, lang)) for lang in SYLLABLES for seed in range(5)
]


@pytest.fixture(scope="module")
def prototypes(spark):
    invalid_rows = [(None, generate_text(0, 99)), ("xx", None), ("yy", "123 !")]
    return fit_prototypes(
        frame(spark, TRAINING_ROWS + invalid_rows, LABELLED_SCHEMA).repartition(3)
    )


def compute_text_profile(text, dimensions=2048):
    code_points = [0, *(ord(char) if char.isalpha() else 0 for char in text.lower()), 0]
    profile = np.zeros(dimensions)
    for trigram, count in Counter(
        ngram
        for ngram in zip(code_points, code_points[1:], code_points[2:])
        if ngram[1]
    ).items():
        bits = np.unpackbits(
            encode_code_points(np.array(trigram), dimensions).view(np.uint8), axis=1
        )
        first, second, third = 1.0 - 2 * bits
        profile += (
            round(16 * count**0.5) * np.roll(first, 128) * np.roll(second, 64) * third
        )
    return profile / np.linalg.norm(profile)


def test_score_is_cosine_similarity_of_trigram_profiles(spark, prototypes):
    text, language_profile = generate_text("unseen", 30, "ru"), compute_text_profile(
        " ".join(text for lang, text in TRAINING_ROWS if lang == "ru")
    )
    assert prototypes.languages == ["de", "en", "fr", "ru"]
    assert prototypes.vectors[3] == pytest.approx(language_profile)
    prediction = identify_language(
        create_docs_df(spark, with_ids([text])), prototypes
    ).first()
    assert (prediction.lang_pred, prediction.score) == (
        "ru",
        pytest.approx(compute_text_profile(text) @ language_profile),
    )


def test_identifies_short_unseen_uppercase_texts(spark, prototypes):
    labels = [lang for lang in SYLLABLES for _ in range(80)]
    rows = with_ids(
        generate_text(f"new {i}", 6, lang).upper() for i, lang in enumerate(labels)
    )
    predictions = identify_language(
        create_docs_df(spark, rows, 1), prototypes
    ).collect()
    assert sum(
        row.lang_pred == labels[row.doc_id] for row in predictions
    ) >= 0.98 * len(labels)


def test_prediction_uses_full_text(spark, prototypes):
    text = generate_text(1, 2000, "en") + generate_text(2, 40_000, "fr")
    assert (
        identify_language(create_docs_df(spark, with_ids([text])), prototypes)
        .first()
        .lang_pred
        == "fr"
    )


def test_edge_case_rows(spark, prototypes):
    predictions = identify_language(
        create_docs_df(spark, make_edge_case_rows()),
        prototypes,
        carry=["doc_id", "score"],
    ).collect()
    assert len(predictions) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert {
        (row.doc_id, row.score) for row in predictions if row.lang_pred == "und"
    } == {(1, 0), (2, 0), (3, 0), (9, 0)}


def test_breaks_ties_alphabetically(spark):
    identical_prototypes = fit_prototypes(
        frame(spark, [("zz", "same text"), ("aa", "same text")], LABELLED_SCHEMA)
    )
    assert (
        identify_language(
            create_docs_df(spark, with_ids(["same"])), identical_prototypes
        )
        .first()
        .lang_pred
        == "aa"
    )


def test_empty_tables(spark, prototypes):
    empty_prototypes = fit_prototypes(frame(spark, [], LABELLED_SCHEMA))
    assert values(
        identify_language(create_docs_df(spark, with_ids(["word"])), empty_prototypes)
    ) == [(0, "und", 0)]
    assert identify_language(create_docs_df(spark, []), prototypes).collect() == []


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    labels = dict(read_table_rows(medium_dir, columns=("doc_id", "lang")))
    predictions = queries.language_id(spark, medium_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and 0.25 < len(is_correct) / len(labels) < 0.4
        and np.mean(is_correct) > 0.98
    )


def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path):
    flipped_dir = with_flipped_labels(
        small_dir, tmp_path, "documents", "lang", fold=1, folds=3
    )
    assert sorted(values(queries.language_id(spark, small_dir))) == sorted(
        values(queries.language_id(spark, flipped_dir))
    )
