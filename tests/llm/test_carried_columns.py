"""Tests that every operator preserves passthrough columns regardless of their names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import concat, lit

from rxtally.llm.decontamination import find_contamination
from rxtally.llm.exact_dedup import exact_duplicates
from rxtally.llm.language import identify_language, fit_prototypes
from rxtally.llm.language_model import score_texts
from rxtally.llm.personal_data import redact_personal_data
from rxtally.llm.piece_model import load_piece_model
from rxtally.llm.pieces import encode_pieces
from rxtally.llm.quality import fit_quality, score_quality
from rxtally.llm.simhash import near_duplicates
from rxtally.llm.suffix_dedup import remove_repeats
from rxtally.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.corpus import create_docs_df, with_ids, generate_text

# Maps each operator to a function that builds its remaining arguments from the documents.
OPERATORS = {
    identify_language: lambda docs_df: [
        fit_prototypes(docs_df.withColumn("lang", lit("en")))
    ],
    near_duplicates: lambda docs_df: [],
    score_texts: lambda docs_df: [None, 1],
    redact_personal_data: lambda docs_df: [],
    remove_repeats: lambda docs_df: [],
    score_toxicity: lambda docs_df: [
        fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "doc_id % 2 AS toxic"))
    ],
    exact_duplicates: lambda docs_df: [],
    find_contamination: lambda docs_df: [
        docs_df.selectExpr("doc_id AS item_id", "text")
    ],
    score_quality: lambda docs_df: [fit_quality(docs_df)],
    encode_pieces: lambda docs_df: [load_piece_model(docs_df.sparkSession)],
}
AWKWARD_COLUMN_NAMES = "meta.url back`tick _length _row _text _body _root _size digest nearest row key training count".split()


@pytest.fixture(scope="module")
def results(spark):
    """Run the operators concurrently, since each one leaves most cores idle."""
    passthrough_cols = {
        name: concat(lit(name), "doc_id") for name in AWKWARD_COLUMN_NAMES
    }
    docs_df = create_docs_df(
        spark,
        with_ids(
            [None, generate_text(1, 60), generate_text(1, 60), generate_text(2, 5)]
        ),
    ).withColumns(passthrough_cols)

    def run_operator(operator):
        return operator(
            docs_df, *OPERATORS[operator](docs_df), carry=docs_df.columns
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        return {operator: pool.submit(run_operator, operator) for operator in OPERATORS}


@pytest.mark.parametrize("operator", OPERATORS)
def test_passthrough_preserves_internal_and_dotted_names_and_replaces_output_columns(
    results, operator
):
    rows = results[operator].result()
    assert sorted(row.doc_id for row in rows) == [0, 1, 2, 3] and len(
        set(rows[0].__fields__)
    ) == len(rows[0])
    assert all(
        row[name] == f"{name}{row.doc_id}"
        for row in rows
        for name in AWKWARD_COLUMN_NAMES
    )
