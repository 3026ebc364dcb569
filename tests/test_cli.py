"""Tests for the command-line interface."""

from datetime import date

import pytest

from carrel import Library
from carrel.cli import build_parser, main
from carrel.plans import discover_jobs


def test_every_job_has_a_subcommand():
    parser = build_parser()
    for name, job in discover_jobs().items():
        assert parser.parse_args([name, "in", "--output", "out"]).job is job


def test_as_of_date_defaults_to_today():
    parse_args = build_parser().parse_args
    assert parse_args(["overdue_members", "in"]).as_of == date.today()
    assert parse_args(["overdue_members", "in", "--as-of", "2024-02-29"]).as_of == date(
        2024, 2, 29
    )


def test_write_job_requires_output():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["archive_loans", "in"])


def test_report_is_published_and_can_be_scanned(spark, small, output, capsys):
    main(["top_borrowed_books", small, "--k", "3", "--output", output])
    assert Library.open(spark, output).table("top_borrowed_books").count() == 3
    capsys.readouterr()
    main(
        [
            "scan_table",
            output,
            "--table",
            "top_borrowed_books",
            "--columns",
            "borrow_count",
        ]
    )
    stdout = capsys.readouterr().out
    assert "borrow_count" in stdout and "title" not in stdout


def test_write_job_receives_paths_and_options(spark, small, output):
    options = ["--as-of", "2030-01-01", "--years", "1", "--database", "archived"]
    main(["archive_loans", small, "--output", output, *options])
    remaining_df = Library.open(spark, output).loans
    assert spark.table("archived.loans").count() == remaining_df.count()
    assert remaining_df.filter(
        "status = 'Returned' AND return_date IS NOT NULL"
    ).isEmpty()
