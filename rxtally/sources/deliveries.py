"""Ingest and validate delivered sales CSV files. Each line holds one record and may be malformed.

Files are read as text and parsed with `from_csv`, because Spark's CSV source drops blank lines and does not expose the
raw text of every line. This way every line is accounted for and rejected lines can be quarantined unchanged.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    from_csv,
    inline_outer,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sha2,
    struct,
    url_decode,
    when,
)
from pyspark.sql.readwriter import DataFrameReader
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from rxtally.errors import MissingInputError
from rxtally.functions.dates import parse_date
from rxtally.functions.numbers import parse_number, parse_whole_number
from rxtally.operators.sizing import repartition_for_cores
from rxtally.schema import MEASURE_COLUMNS, SALES_COLUMNS
from rxtally.sources import files
from rxtally.sources.csv_records import DIALECT

HEADER = ",".join(SALES_COLUMNS)
# Field values that are treated as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL", "null")
PERIOD_PATTERN = r"\A\d{1,4}\z"

SKIPPED = "skipped"
ACCEPTED = "accepted"
BAD_FIELD_COUNT = "bad_field_count"
BAD_DATE = "bad_date"
BAD_PERIOD = "bad_period"
REJECTIONS = (BAD_FIELD_COUNT, BAD_DATE, BAD_PERIOD)

# Directory name and schema of the quarantine table for rejected lines.
QUARANTINE = "quarantine"
REJECTED_LINES_SCHEMA = (
    StructType()
    .add("file_name", "string")
    .add("reason", "string")
    .add("line_text", "string")
)

# Spark's CSV parser fails the whole job on a line with more fields than this.
_PARSER_FIELD_LIMIT = 20_480

# File names that do not match are hashed for use as directory names. The `_RENAMED` table stores the originals.
_PATH_SAFE_NAME_PATTERN = r"\A[A-Za-z0-9][A-Za-z0-9._-]{0,99}\z"
_RENAMED = "_renamed"


def unpack_archive(archive: DataFrame, landing_dir: str) -> None:
    """Restore deliveries from a line-level archive into a new landing directory.

    Each delivery becomes a `file_name=<name>` partition so that large ones can be written by multiple tasks. Any file
    name is supported, including names that are empty or too long for a path.
    """
    is_unsafe_name = ~col("file_name").rlike(_PATH_SAFE_NAME_PATTERN)
    observation = Observation()
    safe_name = when(
        is_unsafe_name, concat(lit("~"), sha2("file_name", 256))
    ).otherwise(col("file_name"))
    (
        archive.repartitionByRange("file_name", "line_id")
        .observe(observation, count_if(is_unsafe_name).alias("unsafe"))
        .withColumn("file_name", safe_name)
        .sortWithinPartitions("file_name", "line_id")
        .select("file_name", "line_text")
        .write.partitionBy("file_name")
        .text(landing_dir)
    )
    if observation.get.get("unsafe"):
        name_mapping = archive.where(is_unsafe_name).select(
            safe_name.alias("file_name"), col("file_name").alias("true_name")
        )
        name_mapping.distinct().write.parquet(f"{landing_dir}/{_RENAMED}/names")


def read_lines(
    spark: SparkSession,
    landing_dir: str,
    reader: DataFrameReader | DataStreamReader | None = None,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read `file_name` and `line_text` from a landing directory, streaming if `reader` is a stream reader.

    The directory contains either plain files or one partition per delivery, as written by `unpack_archive`. If `paths`
    from `list_files` are given, only those files are opened.
    """
    lines = _with_file_names(
        (reader or spark.read).format("text"), spark, landing_dir, "value string", paths
    )
    return repartition_for_cores(
        lines.select("file_name", col("value").alias("line_text"))
    )


def list_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List the `path` and delivery `file_name` of each file in a landing directory without opening it."""
    schema_ddl = "path string, modificationTime timestamp, length long, content binary"
    return _with_file_names(
        spark.read.format("binaryFile"), spark, landing_dir, schema_ddl
    ).select("file_name", "path")


def _with_file_names(
    reader: DataFrameReader | DataStreamReader,
    spark: SparkSession,
    landing_dir: str,
    schema_ddl: str,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    if not files.exists(spark, landing_dir):
        raise MissingInputError(f"there is no landing folder {landing_dir}")
    source = landing_dir if paths is None else list(map(files.escape_glob, paths))
    if not files.get_first_entry_name(spark, landing_dir).startswith("file_name="):
        return reader.load(source, schema=schema_ddl).withColumn(
            "file_name", decode_uri(col("_metadata.file_name"))
        )
    df = reader.load(
        source, schema=f"{schema_ddl}, file_name string", basePath=landing_dir
    )
    if not files.exists(spark, f"{landing_dir}/{_RENAMED}"):
        return df
    joined_df = df.join(
        spark.read.parquet(f"{landing_dir}/{_RENAMED}/names"), "file_name", "left"
    )
    return joined_df.withColumn("file_name", coalesce("true_name", "file_name"))


def split_fields(lines: DataFrame) -> DataFrame:
    """Add the sales columns as strings, converting null tokens to null. `is_record` flags 15-field non-header lines."""
    line = col("line_text")
    unquoted_commas = length(regexp_replace(line, r'"[^"]*+"|[^,"]++', ""))
    is_parsable = (octet_length(line) < _PARSER_FIELD_LIMIT) | (
        unquoted_commas < _PARSER_FIELD_LIMIT
    )
    schema_ddl = ", ".join(f"{name} string" for name in (*SALES_COLUMNS, "_malformed"))
    fields = from_csv(
        when(is_parsable, line),
        schema_ddl,
        {**DIALECT, "columnNameOfCorruptRecord": "_malformed"},
    )
    is_record = is_parsable & isnull("_malformed") & ~line.isin("", HEADER)
    parsed_lines = lines.select("*", _expand_with_pushdown_barrier(fields))
    return parsed_lines.select(
        *lines.columns,
        is_record.alias("is_record"),
        *map(_nullify_null_token, SALES_COLUMNS),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a `verdict`, typed sales columns and an `unreadable_numbers` count. Accepted lines get a null `line_text`."""
    parsers = {"date": parse_date, "year": _parse_period, "month": _parse_period}
    parsers |= dict.fromkeys(MEASURE_COLUMNS, parse_number)
    typed_fields = struct(
        *(parse(col(f"{name}_text")).alias(name) for name, parse in parsers.items())
    )
    verdict = (
        when(col("line_text").isin("", HEADER), SKIPPED)
        .when(~col("is_record"), BAD_FIELD_COUNT)
        .when(isnull("date"), BAD_DATE)
        .when(isnull("year") | isnull("month"), BAD_PERIOD)
        .otherwise(ACCEPTED)
    )
    invalid_number_count = expr(
        " + ".join(
            f"int({name}_text IS NOT NULL AND {name} IS NULL)"
            for name in MEASURE_COLUMNS
        )
    )
    return (
        split_fields(lines)
        .withColumnsRenamed({name: f"{name}_text" for name in parsers})
        .select("*", _expand_with_pushdown_barrier(typed_fields))
        .withColumns({"verdict": verdict, "unreadable_numbers": invalid_number_count})
        .withColumn("line_text", when(col("verdict") != ACCEPTED, col("line_text")))
        .select(*lines.columns, "verdict", *SALES_COLUMNS, "unreadable_numbers")
    )


def get_accepted_sales(validated_lines: DataFrame) -> DataFrame:
    """Return `file_name` and the typed sales columns for each accepted line."""
    return validated_lines.where(col("verdict") == ACCEPTED).select(
        "file_name", *SALES_COLUMNS
    )


def rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return `file_name`, `reason` and the original `line_text` for each rejected line."""
    rejected_df = validated_lines.where(col("verdict").isin(*REJECTIONS))
    return rejected_df.select("file_name", col("verdict").alias("reason"), "line_text")


def quarantine(validated_lines: DataFrame, quarantine_dir: str) -> None:
    """Overwrite the table in `quarantine_dir` with the rejected lines."""
    files.check_safe_to_overwrite(validated_lines.sparkSession, quarantine_dir)
    rejected_lines(validated_lines).hint("rebalance").write.mode("overwrite").parquet(
        quarantine_dir
    )


def build_delivery_report(validated_lines: DataFrame) -> DataFrame:
    """Count skipped, rejected (by reason) and accepted lines for each file."""
    verdict = col("verdict")
    return validated_lines.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        count_if(verdict == SKIPPED).alias("skipped_lines"),
        *(count_if(verdict == reason).alias(reason) for reason in REJECTIONS),
        count_if(verdict == ACCEPTED).alias("accepted_lines"),
        F.sum(when(verdict == ACCEPTED, col("unreadable_numbers")).otherwise(0)).alias(
            "unreadable_numbers"
        ),
    )


def infer_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) that fits all values, per file and column.

    Integer columns containing nulls are inferred as double, matching how DataFrame tools such as pandas load them.
    """
    fields = (
        split_fields(lines)
        .where("is_record")
        .unpivot("file_name", list(SALES_COLUMNS), "column_name", "field")
    )
    field = col("field")
    counts = fields.groupBy("file_name", "column_name").agg(
        count("*").alias("fields"),
        count_if(field.isNull()).alias("missing_fields"),
        count(parse_number(field)).alias("numeric_fields"),
        count(parse_whole_number(field)).alias("whole_fields"),
    )
    text_field_count = col("fields") - col("missing_fields") - col("numeric_fields")
    inferred_type = (
        when(text_field_count > 0, "string")
        .when(col("whole_fields") == col("fields"), "bigint")
        .otherwise("double")
    )
    return counts.withColumns(
        {"text_fields": text_field_count, "inferred_type": inferred_type}
    ).drop("fields", "whole_fields")


def _expand_with_pushdown_barrier(fields: Column) -> Column:
    """Expand a struct with a generator to block predicate pushdown, so that filters do not repeat the parsing."""
    return inline_outer(array(fields))


def _nullify_null_token(name: str) -> Column:
    """Convert null tokens to null. `replace` or `isin` would generate more code than the JVM will compile."""
    length_check = f"octet_length({name}) <= {max(map(len, NULL_TOKENS))}"
    return expr(
        f"if({length_check} AND array_contains(array{NULL_TOKENS}, {name}), NULL, {name}) AS {name}"
    )


def _parse_period(text: Column) -> Column:
    return when(text.rlike(PERIOD_PATTERN), text.try_cast("int"))


def decode_uri(text: Column) -> Column:
    """Decode a percent-encoded file name reported by Spark, preserving literal plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))
