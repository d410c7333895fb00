"""CLI tests, run in-process to share the test Spark session."""

import pytest

from rxtally.cli import main
from tests.helpers import frame, sale, values
from tests.odd_dataset import to_csv_line, write


@pytest.fixture
def output(warehouse):
    return ["--output", warehouse.root, "--namespace", warehouse.namespace]


def test_phases_run_individually_and_enforce_order(small_dir, output, capsys):
    assert main(["run", "--input", small_dir, *output, "--phase", "clean"]) == 1
    assert "needs the finished table 'fact_sales'" in capsys.readouterr().err
    for phase in ("load", "clean"):
        assert main(["run", "--input", small_dir, *output, "--phase", phase]) == 0
    assert "clean_sales" in capsys.readouterr().out


def test_headlines_fails_without_namespace(output, capsys):
    assert main(["headlines", *output]) == 1
    assert "no namespace" in capsys.readouterr().err


def test_headlines_reads_cleaned_deliveries_from_fresh_catalog(
    tmp_path, warehouse, output, capsys
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "sales.csv").write_text(
        to_csv_line(sale(region="Northwest").values())
    )
    assert (
        main(["clean-deliveries", "--input", str(tmp_path / "landing"), *output]) == 0
    )
    assert (
        main(
            [
                "headlines",
                "--output",
                warehouse.root,
                "--namespace",
                f"{warehouse.namespace}_later",
            ]
        )
        == 0
    )
    assert "Northwest" in capsys.readouterr().out


def test_builds_charts_from_single_cleaned_csv_file(tmp_path, warehouse, output):
    (tmp_path / "sales.csv").write_text(to_csv_line(sale().values()))
    assert (
        main(["clean-deliveries", "--input", str(tmp_path / "sales.csv"), *output]) == 0
    )
    assert main(["run", *output, "--phase", "charts"]) == 0
    assert warehouse.table("class_share").first() == ("A", 10.0, 100.0)


def test_query_saves_result_table(small_dir, warehouse, output):
    assert main(["query", "assign_tiers", "--input", small_dir, *output]) == 0
    assert warehouse.table("assign_tiers_result").columns == [
        "rep_name",
        "region",
        "tier",
    ]


def test_list_describes_every_query(capsys):
    assert main(["list"]) == 0
    assert "Which regions drive revenue." in capsys.readouterr().out


def test_ingest_processes_new_files_incrementally(tmp_path, output, capsys):
    (tmp_path / "landing").mkdir()
    for name, sale_ids in (("first.csv", "12"), ("second.csv", "23")):
        lines = [to_csv_line(sale(sale_id).values()) for sale_id in sale_ids]
        (tmp_path / "landing" / name).write_text("\n".join([*lines, "broken"]))
        assert main(["ingest", "--input", str(tmp_path / "landing"), *output]) == 0
    assert (
        capsys.readouterr().out.splitlines()[-1]
        == "3 records stored, 2 lines in quarantine"
    )


def test_run_writes_quality_report_and_overwrites_it_for_new_input(
    tmp_path, warehouse, output, capsys
):
    def run_phase(phase):
        assert main(["run", "--input", str(tmp_path), *output, "--phase", phase]) == 0
        return {row[:3]: row[3:] for row in values(warehouse.table("quality_report"))}

    write(tmp_path, {"fact_sales": [sale("1"), sale("1"), sale("2", units_sold=None)]})
    assert run_phase("load")["null_profile", "units_sold", "missing_pct"] == (
        33.33,
        None,
    )
    report = run_phase("clean")
    assert report["cleaning_audit", "total_rows", "after_count"] == (2, None)
    assert report["validate_clean", None, "last_date"] == (None, "2024-01-15")
    assert "cleaning_audit" in capsys.readouterr().out
    write(tmp_path, {"fact_sales": [sale()]})
    report = run_phase("load")
    assert report["load_raw_sales", None, "total_rows"] == (1, None)
    assert ("validate_clean", None, "last_date") not in report


def test_sql_runs_file_read_only_and_saves_result(
    spark, tmp_path, warehouse, output, capsys
):
    sql_path = tmp_path / "mine.sql"

    def run_sql(text=None):
        if text is not None:
            sql_path.write_text(text, encoding="utf-8-sig")
        return main(["sql", str(sql_path), "--input", warehouse.root, *output])

    assert run_sql() == 1 and "no SQL file" in capsys.readouterr().err
    assert run_sql("SELECT 1") == 1 and "no finished table" in capsys.readouterr().err
    warehouse.save_all(
        {
            "fact_sales": frame(spark, [sale()] * 2),
            "clean_sales": frame(spark, [sale()]),
        }
    )
    statement = """-- it's; a comment
        WITH n AS (SELECT count(*) AS x FROM fact_sales)
        SELECT 'é;' AS x, (SELECT x FROM n) AS X, revenue * 1.5, NULL
        FROM fact_sales_clean ORDER BY 1; /* ; */ -- end"""
    assert run_sql(statement) == 0 and values(warehouse.table("sql_result")) == [
        ("é;", 2, 15.0, None)
    ]
    overwrite_sql = (
        f"INSERT OVERWRITE {warehouse.qualified('fact_sales')} TABLE fact_sales_clean"
    )
    for invalid_sql in (
        "SELECT nothing FROM fact_sales",
        "SELECT 1; SELECT 2",
        "",
        overwrite_sql,
    ):
        assert (
            run_sql(invalid_sql) == 1 and "one valid query" in capsys.readouterr().err
        )
    assert run_sql("SELECT count(*) FROM fact_sales") == 0 and values(
        warehouse.table("sql_result")
    ) == [(2,)]


def test_external_csv_loads_with_inferred_or_declared_schema(
    tmp_path, warehouse, output, capsys
):
    io_args = ["--input", str(tmp_path / "a.csv"), *output]
    assert (
        main(["load-csv", "t", *io_args]) == 1
        and "no CSV file" in capsys.readouterr().err
    )
    (tmp_path / "a.csv").write_bytes(b'id,note\r\n1,"a\r\nb"\r\n?,c\r\n')
    assert main(["load-csv", "t", *io_args, "--null", "?"]) == 0
    assert (
        "holds 2 rows: file_name STRING,record_no BIGINT,id DOUBLE,note STRING"
        in capsys.readouterr().out
    )
    assert (
        main(
            ["declare", "t", "id int NOT NULL, note string", *output, "--sort-by", "id"]
        )
        == 0
    )
    assert main(["import-csv", "t", *io_args, "--null", "?"]) == 0
    assert "holds 1 rows, and its quarantine 1" in capsys.readouterr().out
    assert values(warehouse.table("t")) == [(1, "a\r\nb")]


def test_lookup_finds_loaded_sales_and_release_finds_csv_export(
    tmp_path, warehouse, output, capsys
):
    write(tmp_path, {"fact_sales": [sale("1", rep_name="o'r"), sale("2")]})
    assert main(["run", "--input", str(tmp_path), *output, "--phase", "load"]) == 0
    assert main(["lookup", "rep_name", "o'r", "nobody", *output]) == 0
    assert values(warehouse.table("lookup_result"), "sale_id") == [("1",)]
    assert main(["release", *output]) == 1 and "no CSV copy" in capsys.readouterr().err
    assert main(["release", *output, "--table", "fact_sales", "--compare"]) == 0
    assert capsys.readouterr().out.startswith(warehouse.path("fact_sales/export-"))
