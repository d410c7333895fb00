"""CSV interoperability tests, using Python's csv reader as the reference. All test data is synthetic."""

import csv
import datetime as dt
import gzip
import io
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, spark_partition_id
from pyspark.sql.types import StructType

from rxtally.errors import InvalidCsvError
from rxtally.operators.ordered import add_partition_running_counts
from rxtally.plans.importing import load_csv
from rxtally.sources import csv_records, files
from tests.helpers import (
    assert_same_rows,
    frame,
    max_task_shuffle_read_rows,
    get_query_plan,
    settings,
    stages_of,
    values,
)

FIELD_FRAGMENTS = [
    "a",
    "é😀",
    " ",
    ",",
    '"',
    '""',
    "\r\n",
    "\n",
    "\n\n",
    "\r",
    "\\",
    "#",
    "x,y\r\n1,2",
]
SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "997",
    "spark.sql.files.openCostInBytes": "0",
}


def make_edge_case_csv(seed, num_records, line_ending, quoting=csv.QUOTE_MINIMAL):
    """Generate CSV text with many embedded quotes and line breaks. One field spans several input splits."""
    rng = random.Random(seed)
    rows = [
        [
            "".join(rng.choices(FIELD_FRAGMENTS, k=rng.choice([0, 1, 1, 5])))
            for _ in range(3)
        ]
        for _ in range(num_records)
    ]
    rows[num_records // 2][1] = "looks,like,records\r\n" * (num_records // 2)
    lines = []
    for row in [["id", "two\r\nlines", "a.b"], *rows]:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(row)
        lines += [buffer.getvalue().removesuffix("\r\n"), *[""] * (rng.random() < 0.05)]
    return line_ending.join(lines)


def parse_with_python_csv(text):
    return [
        [field or None for field in row]
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ][1:]


@pytest.mark.parametrize("generated", ["CODEGEN_ONLY", "NO_CODEGEN"])
def test_partition_running_counts_match_window_without_shuffle(spark, generated):
    df = spark.range(500, numPartitions=7).withColumn("task", spark_partition_id())
    condition = F.hash("id") % 3 == 0
    with settings(spark, {"spark.sql.codegen.factoryMode": generated}):
        actual = add_partition_running_counts(
            df, {"some": condition, "all": lit(True)}
        ).where("id % 2 = 0")
        window = Window.partitionBy("task").orderBy("id")
        expected = df.select(
            "*", count_if(condition).over(window), count("*").over(window)
        ).where("id % 2 = 0")
        assert "Exchange" not in get_query_plan(actual)
        assert_same_rows(actual, expected)


def test_load_csv_reads_mixed_formats_and_numbers_records(spark, tmp_path, warehouse):
    file_contents = {
        "dos [1].csv": make_edge_case_csv(2, 300, "\r\n") + "\r\n",
        "unix 100%+.csv": "\n" + make_edge_case_csv(3, 200, "\n"),
        "quoted.csv": make_edge_case_csv(4, 5, "\r\n", csv.QUOTE_ALL),
        "tiny.csv": make_edge_case_csv(5, 2, "\n"),
        "packed.csv.gz": make_edge_case_csv(6, 50, "\r\n"),
        "header.csv": 'id,"two\r\nlines",a.b',
        "empty.csv": "",
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        content = text.encode("utf-8-sig" if "\r\n" in text[-2:] else "utf-8")
        (tmp_path / "in" / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    with settings(spark, SMALL_SPLIT_SETTINGS):
        assert load_csv(warehouse, "t", str(tmp_path / "in")) == 557
    expected = [
        (name, n, *row)
        for name, text in file_contents.items()
        for n, row in enumerate(parse_with_python_csv(text), 1)
    ]
    assert_same_rows(warehouse.table("t"), expected)


def test_load_csv_uses_header_names_and_infers_types_from_all_records(
    spark, tmp_path, warehouse
):
    header = ",gaps,huge,day,late,none,Late,file_name\n"
    (tmp_path / "a.csv").write_text(header + "1,1,1,2024-01-02,007,NA,1e3, x \n" * 300)
    (tmp_path / "b.csv").write_text(
        header + f' +2 ,NaN,{2**63},2024-01-03,12d,"",.5,null'
    )
    load_csv(warehouse, "t", str(tmp_path))
    table = warehouse.table("t")
    names = "file_name record_no _c0 gaps huge day late none Late_ file_name_".split()
    types = (
        "string bigint bigint double double string string double double string".split()
    )
    assert table.dtypes == list(zip(names, types))
    assert_same_rows(
        table.where("record_no = 1"),
        [
            ("a.csv", 1, 1, 1.0, 1.0, "2024-01-02", "007", None, 1000.0, " x "),
            ("b.csv", 1, 2, None, 2.0**63, "2024-01-03", "12d", None, 0.5, None),
        ],
    )


@pytest.mark.parametrize(
    "content, error, message",
    [
        (
            "k,x\n1,2\n3\n",
            PySparkException,
            "record 2 of .*bad.csv does not have 2 fields",
        ),
        (
            "k,x\n1,2,3\n",
            PySparkException,
            "record 1 of .*bad.csv does not have 2 fields",
        ),
        (
            'k,x\n1,"open\n2,3\n',
            PySparkException,
            "bad.csv has a stray quote or ends inside",
        ),
        (
            'k,x\n5" pipe,1\n2,"open\n3,4\n',
            PySparkException,
            "bad.csv has a stray quote or ends inside",
        ),
        (
            'k,x\n"open,1\n2,3\n6" pipe,4\n',
            PySparkException,
            "record 1 of .*bad.csv has a stray quote",
        ),
        ("x,k\n1,2\n", InvalidCsvError, "but another file has"),
        ("k,x\r1,2\r", InvalidCsvError, "all lines end in CR alone or none"),
    ],
)
def test_malformed_file_is_reported_and_existing_table_is_preserved(
    tmp_path, warehouse, content, error, message
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "good.csv").write_text("k,x\n1,2\n")
    (tmp_path / "in" / "bad.csv").write_bytes(content.encode())
    warehouse.save("t", warehouse.spark.range(1))
    with pytest.raises(error, match=message):
        load_csv(warehouse, "t", str(tmp_path / "in"))
    assert values(warehouse.table("t")) == [(0,)]


def make_csv_with_stray_quotes(seed, num_records, line_ending):
    """Generate CSV text with both literal quotes in unquoted fields and quoted multiline fields."""
    rng = random.Random(seed)

    def make_field():
        if rng.random() < 0.5:
            return rng.choice(['5" pipe', 'size 6"', 'say "hi"', 'a""', "plain", ""])
        text = "".join(rng.choices(FIELD_FRAGMENTS, k=4)) + "no,quotes\n" * (
            300 if rng.random() < 0.01 else 0
        )
        return '"' + text.replace('"', '""') + '"'

    return line_ending.join(
        ["k,x", *(f"{make_field()},{make_field()}" for _ in range(num_records))]
    )


def test_quotes_in_unquoted_fields_are_literal_alongside_multiline_fields(
    spark, tmp_path, warehouse
):
    file_contents = {
        "dos.csv": make_csv_with_stray_quotes(1, 900, "\r\n") + "\r\n",
        "unix.csv": make_csv_with_stray_quotes(2, 300, "\n"),
        "paired.csv": 'k,x\n5" pipe,1\n6" pipe,2\n\n"a\nb",3',
        "same_line.csv": 'k,x\n5" pipe,"a\nb,c"\n',
        "sound.csv": 'k,x\n1,"a\nb"\n2,3\n',
    }
    (tmp_path / "in").mkdir()
    for name, text in file_contents.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    expected = [
        (name, n, *row)
        for name, text in file_contents.items()
        for n, row in enumerate(parse_with_python_csv(text), 1)
    ]
    with settings(spark, SMALL_SPLIT_SETTINGS):
        load_csv(warehouse, "t", str(tmp_path / "in"))
        assert csv_records.count_records(spark, str(tmp_path / "in")) == len(expected)
    assert_same_rows(warehouse.table("t"), expected)


def test_file_with_stray_quotes_is_split_across_tasks(spark, tmp_path, at_scale):
    text = make_csv_with_stray_quotes(3, 1500, "\n")
    (tmp_path / "large.csv").write_bytes(text.encode())
    with settings(spark, SMALL_SPLIT_SETTINGS), stages_of(spark) as stages:
        records = (
            csv_records.read_records(spark, str(tmp_path))
            .select("record_no", "record")
            .collect()
        )
    assert "\n".join(record for _, record in sorted(records)) == text
    assert max_task_shuffle_read_rows(spark, stages) < text.count("\n") / 3


@pytest.mark.parametrize(
    "other",
    ["k,x\n1\n", "k,x\n1,2,3\n", "x,k\nk,x\n", 'k,x\n1,"a\nb"\n', 'k,x\n1,"a\rb"\n'],
)
def test_plain_csv_detection_rejects_directory_with_one_irregular_file(
    spark, tmp_path, other
):
    (tmp_path / "a.csv").write_text("k,x\n" + "1,2\n" * 10)
    assert csv_records.detect_plain_csv_columns(spark, str(tmp_path)) == ["k", "x"]
    (tmp_path / "b.csv").write_bytes(other.encode())
    assert csv_records.detect_plain_csv_columns(spark, str(tmp_path)) is None


def test_count_records_skips_quote_tracking_for_single_line_records(
    spark, tmp_path, monkeypatch
):
    file_contents = {
        "a.csv": "k,x\r\n" + '5" pipe,"a,""b"""\r\n\r\n' * 400,
        "b.csv": "\nk,x\n1,2",
        "c.csv": "k,x",
        "d.csv": "",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_bytes(text.encode())
    monkeypatch.setattr(
        csv_records,
        "_resolve_splits",
        lambda _: pytest.fail("the quotes were followed"),
    )
    with settings(spark, SMALL_SPLIT_SETTINGS):
        assert csv_records.count_records(spark, str(tmp_path)) == 401
