import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows, frame, values
from tests.llm.corpus import (
    DOCS_SCHEMA,
    create_docs_df,
    make_edge_case_rows,
    generate_text,
)

STAGES = dict(corpus_pipeline.STAGES)
LEAKED_BENCHMARK_TEXT = generate_text("benchmark", 40)


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    """Write 60 clean documents, then low-quality text, exact and near duplicates, a benchmark leak and a null."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    clean_texts = [generate_text(seed, 80) for seed in range(60)]
    low_quality_texts = [
        " ".join(f"{word}$$$" for word in generate_text(seed, 50).split())
        for seed in range(60, 70)
    ]
    rejected_texts = [
        *low_quality_texts,
        clean_texts[0].replace(". ", ".", 1),
        clean_texts[1].lower(),
        f"{generate_text('host', 90)} {LEAKED_BENCHMARK_TEXT}",
        None,
    ]
    frame(spark, enumerate(clean_texts + rejected_texts), DOCS_SCHEMA).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    benchmark_df = frame(
        spark,
        [(1, LEAKED_BENCHMARK_TEXT), (2, "two words")],
        "item_id long, text string",
    )
    benchmark_df.write.parquet(f"{corpus_dir}/benchmark.parquet")
    return str(corpus_dir)


def test_encodes_only_clean_documents(spark, dataset):
    encoded_rows = values(corpus_pipeline.run(spark, dataset), "doc_id", "round_trip")
    assert_same_rows(encoded_rows, [(doc_id, True) for doc_id in range(60)])


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        ("exact_dedup", [0, 1, 5, 6, 9]),
        ("simhash_near_dedup", [1, 2, 6, 7, 9]),
        ("benchmark_decontamination", [4]),
    ],
)
def test_stages_drop_expected_edge_case_rows_and_preserve_schema(
    spark, dataset, stage, dropped
):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    expected_df = create_docs_df(
        spark, [row for i, row in enumerate(make_edge_case_rows()) if i not in dropped]
    )
    result_df = STAGES[stage](spark, docs_df, dataset)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(result_df, expected_df)


def test_exact_dedup_keeps_one_row_per_duplicate_group_without_broadcast(
    spark, dataset, at_scale
):
    rows = [(1, "again", source) for source in "cab" * 20] + [
        (doc_id, f"text {doc_id}", "z") for doc_id in range(2, 9)
    ]
    docs_df = frame(spark, rows, f"{DOCS_SCHEMA}, source string").repartition(3)
    assert_same_rows(
        STAGES["exact_dedup"](spark, docs_df, dataset), [(1, "again", "a"), *rows[60:]]
    )


def test_encoding_stage_encodes_all_edge_case_rows(spark, dataset):
    encoded_df = STAGES["sentencepiece_encoding"](
        spark, create_docs_df(spark, make_edge_case_rows()), dataset
    )
    assert_same_rows(
        encoded_df.select("doc_id", "round_trip"),
        [(doc_id, True) for doc_id, _ in make_edge_case_rows()],
    )


def test_quality_stage_keeps_prose_and_preserves_schema(spark, dataset):
    docs_df = create_docs_df(spark, make_edge_case_rows())
    result_df = STAGES["quality_classifier"](spark, docs_df, dataset)
    ids = [row.doc_id for row in result_df.collect() if row.score == row.kept == "x"]
    assert result_df.dtypes == docs_df.dtypes and not {1, 2, 3} & set(ids)
    assert [ids.count(doc_id) for doc_id in (6, 7, None, 2**40)] == [2, 2, 2, 1]


@pytest.mark.parametrize("stage", STAGES)
def test_empty_table(spark, dataset, stage):
    assert STAGES[stage](spark, create_docs_df(spark, []), dataset).collect() == []
