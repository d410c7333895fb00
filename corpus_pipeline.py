"""Corpus preprocessing pipeline: quality filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the dataset directory, and processes the full output of the
previous stage. Every stage except the last filters rows and leaves the columns unchanged.

All stages process texts of any length without truncation, accept null or duplicate ids and arbitrarily named extra
columns, and return an empty DataFrame for empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rxtally.llm.batches import filter_by_operator
from rxtally.llm.decontamination import find_contamination
from rxtally.llm.exact_dedup import exact_duplicates
from rxtally.llm.groups import drop_duplicates
from rxtally.llm.piece_model import load_piece_model
from rxtally.llm.pieces import encode_pieces
from rxtally.llm.quality import fit_quality, score_quality
from rxtally.llm.queries import read_corpus_table
from rxtally.llm.scratch import checkpoint_to_scratch
from rxtally.llm.simhash import near_duplicates


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on `docs` and keep the rows it accepts. Null texts and texts with no words are dropped."""
    return filter_by_operator(
        docs, partial(score_quality, model=fit_quality(docs)), col("kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null text counts as empty."""
    return drop_duplicates(docs, exact_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash cluster, choosing the smallest id (nulls last). Texts with no words form one cluster."""
    return drop_duplicates(
        docs, partial(near_duplicates, shingle_words=3, max_distance=2)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the text matches the dataset's benchmark. Null and empty texts are kept."""
    benchmark_df = read_corpus_table(spark, sf_dir, "benchmark")
    return filter_by_operator(
        docs, partial(find_contamination, benchmark=benchmark_df), ~col("contaminated")
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document with its id, piece ids and next-best segmentations. Null text yields no pieces.

    The piece ids always decode to the original text. With a BPE model, about 1% of words are segmented differently
    than by the model's native encoder, so use the same encoder for training and serving.
    """
    return encode_pieces(docs, load_piece_model(spark))


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, checkpointing each result to the shared scratch space."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = checkpoint_to_scratch(stage(spark, docs, sf_dir))
    return docs
