"""End-to-end CLI tests, from a folder of CSV files to the dashboard. Invalid records are synthetic."""

import uuid
from datetime import date

import pytest

from tests.small_shop import write_source_csvs
from tests.support import collect_sorted_rows
from tillhouse.cli import main


@pytest.fixture
def result_of(spark, tmp_path):
    """Provide a helper that runs a CLI command, asserts success and returns the sorted output rows."""

    def run_command(*args) -> list[tuple]:
        output_path = str(tmp_path / uuid.uuid4().hex)
        assert main([*map(str, args), "--output", output_path]) == 0
        return collect_sorted_rows(spark.read.parquet(output_path))

    return run_command


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("cli")
    write_source_csvs(base_dir / "day")
    for file in list((base_dir / "day").iterdir()):
        file.rename(
            file.with_stem("sales" if file.stem == "orders" else f"shop_{file.stem}")
        )
    file_options = ["--file-pattern", "shop_{table}.csv", "--file", "orders=sales.csv"]
    assert (
        main(
            [
                "refresh",
                str(base_dir / "day"),
                str(base_dir / "warehouse"),
                *file_options,
            ]
        )
        == 0
    )
    return base_dir / "warehouse"


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (["--panel", "cards"], [("R$ 220", "2", "R$ 110", "Bed Bath")]),
        (["--panel", "kpis", "--state", "KV"], [(150.5, 1, 15, 150.5)]),
        (
            ["--panel", "months", "--start", "2024-02-01", "--end", "2024-03-01"],
            [(date(2024, 3, 1), 70, 1)],
        ),
        (
            ["--panel", "filters"],
            [
                (*state, date(2024, 1, 7), date(2024, 3, 1))
                for state in (("KV", 1), ("ZU", 2))
            ],
        ),
    ],
)
def test_dashboard(result_of, warehouse, options, expected):
    assert result_of("dashboard", warehouse, *options) == expected


def test_sql_queries_all_layers_and_binds_date_list_and_string_params(
    result_of, warehouse
):
    sql = """SELECT count(*) AS n FROM marts.fact_orders JOIN dim_customer USING (customer_key)
              JOIN landing.stg_orders USING (order_id) JOIN landing.orders USING (order_id)
              WHERE purchased_at >= :start AND array_contains(:states, state) AND zip_code_prefix = :zip"""
    schema_options = ["--staging-schema", "landing", "--mart-schema", "marts"]
    param_options = [
        "--param",
        "start=2024-01-01",
        "--param",
        'states=["KV", "ZU"]',
        "--param",
        "zip=01310",
    ]
    assert result_of("sql", warehouse, sql, *schema_options, *param_options) == [(2,)]


def test_subcommands_report_failure_via_exit_code(spark, tmp_path):
    source_dir = write_source_csvs(tmp_path / "day", order_items=["o2,2,p1,s1,,-4,0"])
    warehouse_dir = str(tmp_path / "warehouse")
    failures_path = str(tmp_path / "cases")
    commands = [
        ["check", warehouse_dir],
        ["ingest", source_dir, warehouse_dir],
        ["build", warehouse_dir],
        ["check", warehouse_dir],
    ]
    assert list(map(main, commands)) == [1, 0, 0, 0]
    assert main(["validate", warehouse_dir, "--failure-cases", failures_path]) == 1
    assert collect_sorted_rows(spark.read.parquet(failures_path)) == [
        ("staging_order_items", "at_least_zero", "price", "-4.00")
    ]
    assert (
        main(
            [
                "refresh",
                write_source_csvs(tmp_path / "next", orders=['"never closed']),
                warehouse_dir,
            ]
        )
        == 1
    )


def test_inspect_compares_daily_exports_without_ingesting(result_of, tmp_path):
    exports_dir = tmp_path / "exports"
    first_day = date(2024, 5, 1)
    second_day = date(2024, 5, 2)
    write_source_csvs(exports_dir / str(first_day))
    write_source_csvs(exports_dir / str(second_day), orders=["o3,c1,created,soon,,,,"])
    column = "order_purchase_timestamp"
    assert result_of("inspect", "drift", exports_dir) == [
        ("orders", second_day, column, first_day, "retyped", "timestamp", "text")
    ]
    assert result_of("inspect", "changed-orders", exports_dir) == [
        (second_day, "o3", first_day, "added", 0, 1)
    ]
    assert [row[-2:] for row in result_of("inspect", "rejects", exports_dir)] == [
        ("bad_value", column)
    ]


def test_stream_processes_available_files_and_terminates(result_of, tmp_path):
    (tmp_path / "payment_files" / "2024-05-01").mkdir(parents=True)
    (tmp_path / "payment_files" / "2024-05-01" / "a.csv").write_text(
        "order_id,payment_value\no1,5\n"
    )
    ingested_rows = result_of("stream", "csv_ingest", tmp_path, tmp_path / "payments")
    assert ingested_rows == [(date(2024, 5, 1), "o1", None, None, None, 5)]
