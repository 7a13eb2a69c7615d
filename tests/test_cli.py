"""Tests for the command-line interface."""

import csv
from decimal import Decimal
from pathlib import Path

import pytest

from ledgerloom.catalog import JOBS
from ledgerloom.cli import build_parser, main
from tests.made_up import sale, write_sheets

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    sales = [
        sale("T1"),
        sale("T2", region="S", status="Failed", net_amount="300"),
        sale("T1", customer_name='A, "B"'),
    ]
    return write_sheets(tmp_path_factory.mktemp("sheets"), sales=sales)


def test_help_and_readme_list_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    for text in (build_parser().format_help(), readme):
        assert [name for name in JOBS if name not in text] == []


def test_parses_options_using_job_parameter_types():
    parse = build_parser().parse_args
    assert parse(
        ["amount_arithmetic_check", "in", "--tolerance", "0.5"]
    ).tolerance == Decimal("0.5")
    assert parse(["monetary_unit_sample", "in", "--points", "50"]).points == 50
    assert parse(["warehouse_full_refresh", "in", "--resume"]).resume is True


def test_empty_value_clears_a_slicer(spark, data_dir, tmp_path):
    options = [
        "--dimension",
        "region",
        "--status",
        "",
        "--fiscal-quarter",
        "FQ1",
        "--output",
        str(tmp_path / "view"),
    ]
    assert main(["sales_breakdown_sliced", data_dir, *options]) == 0
    result_df = spark.read.parquet(str(tmp_path / "view")).sort("sales_rank")
    assert result_df.collect() == [
        ("South", 300, 1, 0.75, 1),
        ("North", 100, 1, 0.25, 2),
    ]


def test_prints_result_in_rank_order_without_output_dir(data_dir, capsys):
    assert (
        main(
            [
                "sales_breakdown_sliced",
                data_dir,
                "--dimension",
                "region",
                "--status",
                "",
            ]
        )
        == 0
    )
    stdout = capsys.readouterr().out
    assert stdout.index("South") < stdout.index("North")


def test_csv_output_is_readable_by_stdlib_reader(data_dir, tmp_path):
    assert (
        main(
            [
                "silver_sales_rejects",
                data_dir,
                "--output",
                str(tmp_path / "rejects"),
                "--format",
                "csv",
            ]
        )
        == 0
    )
    rows = [
        row
        for file in tmp_path.glob("rejects/*.csv")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    assert [(row["customer_name"], row["reject_reasons"]) for row in rows] == [
        ('A, "B"', '["duplicate"]')
    ]


@pytest.mark.parametrize(
    ("option", "value"), [("--dimension", "city"), ("--fiscal-year", "2025")]
)
def test_invalid_option_value_fails_with_error_message(data_dir, caplog, option, value):
    assert main(["sales_breakdown_sliced", data_dir, option, value]) == 1
    assert repr(value) in caplog.text


def test_missing_input_or_existing_output_fails_with_error_message(
    data_dir, tmp_path, caplog
):
    assert main(["sales_trend", str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in caplog.text
    assert main(["sales_trend", data_dir, "--output", str(tmp_path)]) == 1
    assert "exists already" in caplog.text
