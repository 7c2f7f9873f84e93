"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from reviewdesk.catalog import discover_jobs
from reviewdesk.cli import main
from reviewdesk.sources.sheets import read_sheet
from reviewdesk.sources.versions import read_published
from tests.support import question, collect_rows, status


@pytest.fixture
def folder(make_tables):
    # The note text is synthetic.
    question_row = question(
        "q1",
        "2022-06-01",
        messages='[{"text": "Two sums"}]',
        user_id_external="u1",
        user_type_external="web",
    )
    return make_tables(
        questions=[question_row], statuses=[status("q1", "ann", "2022-06-01")]
    )


def test_flags_are_passed_to_job_settings(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    flags = ["--keyword", "sums", "--last-day", "2022-06-30"]
    flags += ["--channel-prefixes", '[["web", "w/"]]']
    main(["note_search", "--input", folder, "--output", output_dir, *flags])
    assert collect_rows(read_published(spark, output_dir), "note", "user") == [
        ("two sums", "w/u1")
    ]


def test_csv_output_and_list_flags(spark, folder, tmp_path):
    output_dir = str(tmp_path / "out")
    flags = ["--format", "csv", "--keywords", "two", "three"]
    main(["note_keyword_trends", "--input", folder, "--output", output_dir, *flags])
    schema = "keyword string, day date, notes long, questions long, share double"
    assert collect_rows(read_sheet(spark, output_dir, schema), "keyword", "share") == [
        ("two", 1.0)
    ]


def test_prints_rows_when_output_is_omitted(spark, folder, capsys):
    main(["user_history", "--input", folder, "--user", "u1"])
    assert "q1" in capsys.readouterr().out


def test_loaded_store_can_be_used_as_input(spark, folder, tmp_path, capsys):
    store_dir = str(tmp_path / "store")
    main(["source_tables_load", "--input", folder, "--store-dir", store_dir])
    capsys.readouterr()
    main(
        ["user_history", "--input", store_dir, "--input-kind", "store", "--user", "u1"]
    )
    assert "q1" in capsys.readouterr().out


def test_side_output_persists_after_command_exits(spark, make_tables, tmp_path, capsys):
    # The messages JSON is intentionally truncated.
    input_dir = make_tables(questions=[question("q", messages="[")])
    command = ["messages_validation", "--input", input_dir]
    main([*command, "--output", str(tmp_path / "out")])
    assert collect_rows(read_published(spark, tmp_path / "out/quarantine")) == [
        ("q", "malformed", "[")
    ]
    with pytest.raises(SystemExit):
        main(command)
    assert "--quarantine-dir or --output" in capsys.readouterr().err


def test_user_history_requires_user_flag(folder, capsys):
    with pytest.raises(SystemExit):
        main(["user_history", "--input", folder])
    assert "required: --user" in capsys.readouterr().err


def test_invalid_setting_is_usage_error(folder, capsys):
    with pytest.raises(SystemExit):
        main(["review_queue", "--input", folder, "--newcomer-share", "2"])
    assert "newcomer_share must lie between 0 and 1" in capsys.readouterr().err


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
