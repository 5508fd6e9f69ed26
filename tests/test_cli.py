"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from cellarbook import cli
from cellarbook.jobs import JOBS
from cellarbook.sources.store import Store
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_purchase


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_prints_and_writes_report(spark, data, output, capsys):
    data.add(
        purchases=[
            make_purchase(),
            make_purchase(),
            make_purchase(code="BB1"),
            make_purchase(code="CC1"),
        ]
    )
    cli.main(["member_top_regions", data.path, "--top", "1", "--output", output])
    assert "region_code" in capsys.readouterr().out
    assert_rows_equal(Store(spark, output).read("result"), [(1, 1, "AA", 2, 0.5)])


def test_passes_output_path_to_job_that_writes_datasets(spark, data, output):
    cli.main(
        [
            "product_catalogue",
            data.add(purchases=[make_purchase()]),
            "--output",
            output,
            "--show",
            "0",
        ]
    )
    assert Store(spark, output).read("catalogue").count() == 1


def test_option_types_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    assert parse_args(["order_page_pdf_archive", "data", "--unpack"]).unpack is True
    assert (
        parse_args(
            ["stream_member_cards", "data", "--watch-seconds", "5"]
        ).watch_seconds
        == 5
    )


def test_rejects_option_from_another_job(data, capsys):
    with pytest.raises(SystemExit):
        cli.main(["purchase_summary", data.path, "--top", "3"])
    assert "--top" in capsys.readouterr().err


def test_help_and_readme_list_all_jobs():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    for text in (cli.build_parser().format_help(), readme):
        assert set(JOBS) <= set(re.findall(r"\w+", text))
