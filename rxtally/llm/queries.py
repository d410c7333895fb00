"""Queries that run each corpus operator with default parameters on its full table in a dataset directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from rxtally.llm.decontamination import find_contamination
from rxtally.llm.exact_dedup import exact_duplicates
from rxtally.llm.language import identify_language, fit_prototypes
from rxtally.llm.language_model import score_texts
from rxtally.llm.lexical_search import build_index, search_index
from rxtally.llm.personal_data import PII_TYPES, find_personal_data
from rxtally.llm.piece_model import load_piece_model
from rxtally.llm.pieces import encode_pieces, segmentations
from rxtally.llm.quality import fit_quality, score_quality
from rxtally.llm.simhash import near_duplicates
from rxtally.llm.suffix_dedup import remove_repeats
from rxtally.llm.toxicity import fit_toxicity, score_toxicity
from rxtally.llm.url_filter import ALLOW, BLOCK, judge_urls
from rxtally.sources.datasets import get_table_path

# Allowlist and blocklist rules for the crawl, as (host, path, verdict).
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a dataset's `documents`, `labels`, `benchmark`, `pages` or `conversations` table."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, equals `fold`. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, training on two thirds of the corpus and marking the rest as held out."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(1, 3))
    return identify_language(
        docs, fit_prototypes(docs.where(~col("held_out"))), carry=["doc_id", "held_out"]
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups = near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, training on six sevenths and marking the rest as held out."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(2, 7))
    return score_texts(docs, training=~col("held_out"), carry=["doc_id", "held_out"])


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of unobfuscated PII spans, plus all spans including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(pii_type: str) -> Column:
        return (
            size(F.filter(plain_spans, lambda span: span.kind == pii_type))
            .cast("long")
            .alias(f"n_{pii_type}")
        )

    plain_spans = F.filter("spans", lambda span: ~span.disguised)
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *map(count_spans, PII_TYPES),
        sha2(format_spans(plain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of at least 200 bytes and return per-document counts and a digest of the remainder."""
    return remove_repeats(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document toxicity with evidence, training on four fifths of the labels and marking the rest as held out."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", in_fold(0, 5))
    labels = read_corpus_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    return score_toxicity(
        docs, fit_toxicity(docs, labels), carry=["doc_id", "held_out"]
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy of its text, ignoring whitespace differences."""
    return exact_duplicates(read_corpus_table(spark, data_dir))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark and a digest of the matching item ids."""
    contamination = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and `kept` flag, using a model trained only on heuristic labels."""
    docs = read_corpus_table(spark, data_dir)
    return score_quality(docs, fit_quality(docs))


def sentencepiece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four SentencePiece segmentations and whether the best decodes to the original text."""
    return encode_pieces(read_corpus_table(spark, data_dir), load_piece_model(spark))


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations, one per row, with rank, score and all piece ids."""
    return segmentations(sentencepiece_encoding(spark, data_dir))


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    index = build_index(read_corpus_table(spark, data_dir))
    return search_index(index, read_corpus_table(spark, data_dir, "benchmark"))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, its longest matching rule in `URL_RULES`, and whether it is allowed."""
    rules = spark.range(1).select(
        inline(array(*(struct(*map(lit, rule)) for rule in URL_RULES)))
    )
    return judge_urls(
        read_corpus_table(spark, data_dir, "pages"),
        rules.toDF("host", "path", "verdict"),
    )
