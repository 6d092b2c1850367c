from datetime import UTC, datetime, timedelta
from pathlib import Path

import pytest

from wayledger.cli import build_parser, main
from wayledger.plans.catalog import JOBS


def test_help_lists_every_job():
    help_words = build_parser().format_help().split()
    assert set(JOBS) <= set(help_words)


def test_job_guide_matches_job_docstrings():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    assert [
        name
        for name, job in JOBS.items()
        if f"### `{name}`\n\n{job.__doc__}" not in guide
    ] == []


def test_options_are_parsed_by_parameter_type():
    options = build_parser().parse_args(
        ["check_feed_freshness", "raw", "--as-of", "2026-01-02", "--max-age", "36h"]
    )
    assert (options.as_of, options.max_age) == (
        datetime(2026, 1, 2, tzinfo=UTC),
        timedelta(hours=36),
    )
    with pytest.raises(SystemExit):
        build_parser().parse_args(["check_feed_freshness", "raw", "--max-age", "soon"])


def test_save_option_writes_result_as_parquet(spark, messy_dir, folder):
    cli_args = [
        "--metrics",
        "payment_count",
        "--by",
        "month_start",
        "--save",
        f"{folder}/out",
    ]
    assert main(["payment_metrics_filtered", messy_dir, *cli_args]) == 0
    assert spark.read.parquet(f"{folder}/out").columns == [
        "month_start",
        "payment_count",
    ]


@pytest.mark.usefixtures("spark")
def test_failed_data_test_returns_nonzero_exit_code(messy_dir, empty_dir):
    assert main(["source_test_report", messy_dir]) == 1
    assert main(["source_test_report", empty_dir]) == 0
