"""Tests for the command-line interface."""

from datetime import date

import pytest

from lendlake.catalog import all_queries
from lendlake.cli import build_parser, main
from lendlake.jobs.ledger import LEDGER
from lendlake.sources.snapshot import Snapshot


def test_help_lists_every_query():
    parser = build_parser()
    usage = parser.format_help()
    assert all(name in usage for name in all_queries())


def test_options_are_parsed_as_query_parameter_types():
    command = "daily_fee_ledger --source a --target b --first 2024-03-01 --last today --rebook"
    options = build_parser().parse_args(command.split())
    assert (options.first, options.rebook) == (date(2024, 3, 1), True)
    assert isinstance(options.last, date)


def test_report_as_of_defaults_to_today():
    start_date = date.today()
    assert (
        start_date
        <= build_parser().parse_args(["loan_fees", "--source", "a"]).as_of
        <= date.today()
    )


def test_job_requires_target():
    with pytest.raises(SystemExit):
        build_parser().parse_args(["checkout_copies", "--source", "a"])


def test_invalid_source_exits_with_one_line_error(spark, target):
    with pytest.raises(SystemExit, match="lendlake: no table 'loans'"):
        main(["loan_fees", "--source", target])


def test_report_writes_to_output_path(spark, awkward, target):
    main(
        ["top_libraries_by_copies", "--source", awkward, "--k", "2", "--output", target]
    )
    assert spark.read.parquet(target).count() == 2


def test_job_publishes_to_target(spark, awkward, target, capsys):
    date_range_args = ["--first", "2024-01-14", "--last", "2024-01-15"]
    main(
        ["daily_fee_ledger", "--source", awkward, "--target", target, *date_range_args]
    )
    assert Snapshot(spark, target).partitions(LEDGER) == {"2024-01-14", "2024-01-15"}
    assert "outstanding" in capsys.readouterr().out


def test_stream_accepts_files_per_batch_option(spark, awkward, target):
    main(
        [
            "stream_import_quality",
            "--source",
            awkward,
            "--target",
            target,
            "--files-per-batch",
            "1",
        ]
    )
    assert Snapshot(spark, target).version == 1
