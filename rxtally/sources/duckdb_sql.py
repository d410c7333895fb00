"""DuckDB reference SQL for the file and master data queries."""

from rxtally.functions.duckdb_sql import union_all
from rxtally.schema import MEASURE_COLUMNS, SALES_COLUMNS


def number(expr: str) -> str:
    """Build SQL that parses `expr` as a finite decimal number, returning null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
        AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"""


def csv_round_trip_sql(source: str) -> str:
    """Build SQL for the expected sales after a CSV round trip, which converts empty strings to null."""
    columns = (
        f"CASE WHEN {name}::VARCHAR != '' THEN {name} END AS {name}"
        for name in SALES_COLUMNS
    )
    return f"SELECT {', '.join(columns)} FROM {source}"


def _cast_field_sql(name: str, expr: str) -> str:
    if name == "date":
        is_iso_date = f"regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {expr} >= '0001'"
        return f"CASE WHEN {is_iso_date} THEN try_cast({expr} AS DATE) END"
    if name in ("year", "month"):
        return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,4}}') THEN try_cast({expr} AS INT) END"
    return number(expr) if name in MEASURE_COLUMNS else expr


SPLIT_LINES = f"""
    SELECT line_id, file_name, line_text IN ('', '{",".join(SALES_COLUMNS)}') AS skipped,
        [if(f IN ('', 'NA', 'N/A', 'NaN', 'NULL', 'null'), NULL, f) FOR f IN
            [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
             FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)]] AS fields
    FROM sales_csv_lines"""

_TYPED_COLUMNS = ", ".join(
    f"{_cast_field_sql(name, f'fields[{index}]')} AS {name}"
    for index, name in enumerate(SALES_COLUMNS, 1)
)
VALIDATED_LINES = f"""
    SELECT *, CASE WHEN skipped THEN 'skipped' WHEN len(fields) != 15 THEN 'bad_field_count'
        WHEN date IS NULL THEN 'bad_date' WHEN year + month IS NULL THEN 'bad_period' ELSE 'accepted' END AS verdict
    FROM (SELECT *, {_TYPED_COLUMNS} FROM ({SPLIT_LINES}))"""

READ_SALES_CSV = f"""SELECT file_name, {", ".join(SALES_COLUMNS)} FROM ({VALIDATED_LINES}) WHERE verdict = 'accepted'"""
DELIVERED_SALES = f"SELECT * EXCLUDE (file_name) FROM ({READ_SALES_CSV})"

CSV_DELIVERY_REPORT = f"""
    SELECT file_name, count(*) AS total_lines, count(*) FILTER (verdict = 'skipped') AS skipped_lines,
        count(*) FILTER (verdict = 'bad_field_count') AS bad_field_count,
        count(*) FILTER (verdict = 'bad_date') AS bad_date, count(*) FILTER (verdict = 'bad_period') AS bad_period,
        count(*) FILTER (verdict = 'accepted') AS accepted_lines,
        sum(if(verdict = 'accepted', list_count(fields[12:]) - list_count([{", ".join(MEASURE_COLUMNS)}]), 0))::BIGINT
            AS unreadable_numbers
    FROM ({VALIDATED_LINES}) GROUP BY ALL"""

INFER_CSV_TYPES = f"""
    SELECT file_name, column_name, count(*) - count(field) AS missing_fields,
        count({number("field")}) AS numeric_fields, count(field) - numeric_fields AS text_fields,
        CASE WHEN text_fields > 0 THEN 'string'
             WHEN bool_and(try_cast(field AS BIGINT) IS NOT NULL AND NOT regexp_matches(field, '[.eE]')) THEN 'bigint'
             ELSE 'double' END AS inferred_type
    FROM (SELECT file_name, unnest({list(SALES_COLUMNS)}) AS column_name, unnest(fields) AS field
          FROM ({SPLIT_LINES}) WHERE len(fields) = 15 AND NOT skipped)
    GROUP BY file_name, column_name"""

CSV_ROUND_TRIP = csv_round_trip_sql("fact_sales")

LOAD_MASTER_DATA = union_all(
    [
        """SELECT 'rep' AS lookup, region AS entry_key, list_position AS ordinal, rep_name AS text_value,
            NULL::DOUBLE AS number_value FROM roster""",
        "SELECT 'drug_class', drug_name, NULL, drug_class, NULL FROM products",
        "SELECT 'price_min', drug_name, NULL, NULL, price_min FROM products",
        "SELECT 'price_max', drug_name, NULL, NULL, price_max FROM products",
        "SELECT 'manager', region, NULL, manager, NULL FROM territories",
        "SELECT 'region_factor', region, NULL, NULL, factor FROM territories",
        "SELECT 'season_factor', drug_class, month, NULL, factor FROM season_factors",
        "SELECT 'growth_factor', NULL, year, NULL, factor FROM growth_factors",
    ]
)
