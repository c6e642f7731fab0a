from datetime import date

import pytest

from carrel import read_stored
from carrel.cli import build_parser, main
from carrel.jobs import JOBS
from tests.support import rows_of


def test_help_lists_every_job():
    assert set(JOBS) <= set(build_parser().format_help().split())


def test_options_match_job_signature_and_dates_default_to_today():
    parse = build_parser().parse_args
    assert parse(["inactive_members", "--source", "x"]).today == date.today()
    args = parse(["selected_months_summary", "--source", "x", "--months", "4", "5"])
    assert (args.year, args.months) == (date.today().year, [4, 5])
    cutoff = parse(
        ["member_lapse_risk", "--source", "x", "--cutoff", "2025-01-31"]
    ).cutoff
    assert cutoff == date(2025, 1, 31)


def test_report_is_written_and_printed(spark, small, output, capsys):
    main(["top_members", "--source", small, "--output", str(output), "--k", "1"])
    assert "Ana" in capsys.readouterr().out
    assert rows_of(read_stored(spark, output / "top_members")) == [("Ana", 4)]


@pytest.mark.usefixtures("spark")
def test_loans_option_reads_from_stored_layout(small, empty, output, capsys):
    main(["layout_by_date", "--source", small, "--output", str(output), "--show", "0"])
    layout_path = str(output / "loans_by_date_layout")
    main(["year_coverage", "--source", empty, "--loans", layout_path, "--year", "2024"])
    assert "2024-12-31" in capsys.readouterr().out


def test_output_folder_is_passed_to_job(spark, small, output):
    main(["loan_details", "--source", small, "--output", str(output)])
    assert read_stored(spark, output / "loan_details").count() == 10


@pytest.mark.usefixtures("spark")
def test_missing_table_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["member_count", "--source", str(tmp_path)])
    assert exc_info.value.code == 1
    assert "carrel: Table members: nothing is stored at" in capsys.readouterr().err


@pytest.mark.usefixtures("spark")
def test_explain_prints_the_plan(small, capsys):
    main(["loans_by_member_id", "--source", small, "--explain"])
    assert "HashAggregate" in capsys.readouterr().out
