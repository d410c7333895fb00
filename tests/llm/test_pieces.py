import os
import random
from pathlib import Path

import pytest
from pyspark.errors import PythonException
from sentencepiece import SentencePieceProcessor

from rxtally.llm import queries
from rxtally.llm.piece_model import DEFAULT_MODEL_FILE, load_piece_model
from rxtally.llm.pieces import decode_pieces, encode_pieces, segmentations
from tests.helpers import assert_same_rows, frame, values
from tests.llm.corpus import (
    SYLLABLES,
    create_docs_df,
    with_ids,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)


@pytest.fixture(scope="module")
def model(spark, model_file):
    return load_piece_model(spark, model_file.absolute().as_uri())


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def unigram_file(model_file, tmp_path_factory):
    path = tmp_path_factory.mktemp("pieces") / "unigram.model"
    # Concatenated protobuf messages are merged, so appending these bytes sets the trainer's model type to unigram.
    path.write_bytes(model_file.read_bytes() + b"\x12\x02\x18\x01")
    return str(path)


@pytest.fixture(scope="module")
def unigram_model(spark, unigram_file):
    return load_piece_model(spark, unigram_file)


def reference_nbest_scores(processor, piece_scores, text, n):
    """Return the n best segmentation scores for `text`, keeping the top n at each character position."""
    normalized = processor.normalize(text)
    beams = [[0.0]]
    for end in range(1, len(normalized) + 1):
        piece_ids = {
            start: processor.piece_to_id(normalized[start:end])
            for start in range(max(0, end - 16), end)
        }
        edge_scores = {
            start: piece_scores[piece_id]
            for start, piece_id in piece_ids.items()
            if piece_id or start == end - 1
        }
        beams.append(
            sorted(
                (
                    score + edge_score
                    for start, edge_score in edge_scores.items()
                    for score in beams[start]
                ),
                reverse=True,
            )[:n]
        )
    return beams[-1]


@pytest.mark.parametrize("kind", ["model", "unigram_model"])
@pytest.mark.parametrize("n_best", [1, 2, 9])
def test_n_best_segmentations_are_distinct_and_match_reference_scores(
    spark, request, library, kind, n_best
):
    model = request.getfixturevalue(kind)
    rng = random.Random(n_best)
    fragments = [
        "the",
        " the",
        "  ",
        " ",
        "\n",
        "inter",
        "national",
        "é",
        "𓀀",
        "日本",
        "aaaa",
        "1",
        ".",
    ]
    texts = [
        "",
        "1",
        "\n",
        " " * 40,
        "the " * 30,
        generate_text(1, 150),
        generate_text(2, 40, "ru"),
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(150)]
    paths = (
        segmentations(
            encode_pieces(create_docs_df(spark, with_ids(texts)), model, n_best)
        )
        .orderBy("rank")
        .collect()
    )
    for doc_id, text in enumerate(texts):
        doc_paths = [path for path in paths if path.doc_id == doc_id]
        assert [path.score for path in doc_paths] == reference_nbest_scores(
            library, model.scores, text, n_best
        ), text
        assert len({tuple(path.ids) for path in doc_paths}) == len(doc_paths)
        for path in doc_paths:
            assert (
                library.decode(path.ids) == text
                and model.scores[path.ids].sum() == path.score
            )


def test_unigram_best_path_matches_sentencepiece(spark, unigram_model, unigram_file):
    processor = SentencePieceProcessor(model_file=unigram_file)
    assert unigram_model.scores.tolist() == list(
        map(processor.get_score, range(processor.get_piece_size()))
    )
    texts = [
        "Hello world",
        "Segmentation of unusual words, internationally",
        "The quick brown fox jumps.",
    ]
    encoded_df = encode_pieces(
        create_docs_df(spark, with_ids(texts)), unigram_model
    ).orderBy("doc_id")
    assert [row.ids for row in encoded_df.collect()] == processor.encode(texts)


def test_bpe_best_path_closely_matches_sentencepiece(spark, model, library):
    sentences = [
        "Hello world",
        "Segmentation of unusual words, internationally",
        "The quick brown fox jumps.",
    ]
    words = [word for lang in SYLLABLES for word in generate_text(0, 500, lang).split()]
    encoded_df = encode_pieces(
        create_docs_df(spark, with_ids(sentences + words)), model
    ).orderBy("doc_id")
    actual = [row.ids for row in encoded_df.collect()]
    expected = library.encode(sentences + words)
    assert actual[: len(sentences)] == expected[: len(sentences)]
    assert sum(
        actual_ids == expected_ids for actual_ids, expected_ids in zip(actual, expected)
    ) > 0.98 * len(actual)
    assert sum(map(len, actual)) == pytest.approx(sum(map(len, expected)), rel=0.01)


def test_edge_case_rows_round_trip(spark, model):
    rows = make_edge_case_rows() + [
        (20, "<s> <unk> <0x41> </s>"),
        (21, "  leading and trailing  "),
    ]
    encoded_df = encode_pieces(create_docs_df(spark, rows), model)
    decoded_df = encoded_df.select("doc_id", decode_pieces("ids", model), "round_trip")
    assert_same_rows(decoded_df, [(doc_id, text or "", True) for doc_id, text in rows])


def test_invalid_utf8_is_replaced_and_reported(spark, model):
    encoded_df = encode_pieces(
        spark.sql("select 1 doc_id, cast(x'61ff62' as string) text"), model
    )
    assert values(encoded_df, decode_pieces("ids", model), "round_trip") == [
        ("a�b", False)
    ]


def test_decoding_edge_case_ids(spark, model, library):
    word_ids = library.encode("word")
    id_lists = [None, [], [1, *word_ids, None, 2], [library.piece_to_id("<0xC3>")]]
    decoded_df = frame(spark, [(ids,) for ids in id_lists], "ids array<int>").select(
        decode_pieces("ids", model)
    )
    assert values(decoded_df) == [(None,), ("",), ("word",), ("�",)]
    with pytest.raises(PythonException, match="piece ids must lie"):
        frame(spark, [([-1],)], "ids array<int>").select(
            decode_pieces("ids", model)
        ).collect()


def test_empty_table_and_only_empty_texts(spark, model):
    assert encode_pieces(create_docs_df(spark, []), model).collect() == []
    assert values(encode_pieces(create_docs_df(spark, [(1, None)]), model)) == [
        (1, [], 0, 0, [], True)
    ]


def test_query_output_round_trips_through_sentencepiece(spark, library, small_dir):
    encoded_rows = queries.sentencepiece_encoding(spark, small_dir).collect()
    assert_same_rows(
        [(row.doc_id, library.decode(row.ids)) for row in encoded_rows],
        read_table_rows(small_dir),
    )
    assert all(row.round_trip and row.n_tokens == len(row.ids) for row in encoded_rows)
