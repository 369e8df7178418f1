"""End-to-end tests that chain CLI commands as a user would."""

import pytest

from latecast.cli import COMMANDS, main
from latecast.plans.refresh import ConsolidatedStore
from latecast.queries import reports_sql, streams_sql, tables_sql
from latecast.queries.catalog import all_queries
from latecast.sources.tables import read_table
from tests.support import assert_matches_sql, assert_same_rows


def test_compare_commands_read_stage_outputs_of_run(spark, small, tmp_path, capsys):
    main(["run", small, str(tmp_path), "--trees", "1"])
    main(
        [
            "compare-exploratory",
            str(tmp_path / "consolidated"),
            "--trees",
            "1",
            "--trials",
            "1",
        ]
    )
    main(["compare-final", str(tmp_path / "processed"), "--trees", "1"])
    stdout = capsys.readouterr().out
    assert all(row in stdout for row in ("scored|", "cost_weighted|", "final_best_f1|"))


@pytest.mark.parametrize("command", ["train", "tune"])
def test_no_model_is_saved_without_delivered_items(spark, empty, tmp_path, command):
    main(["query", "processed_features", empty, "--output", str(tmp_path)])
    with pytest.raises(ValueError, match="no delivered items"):
        main([command, str(tmp_path / "processed"), str(tmp_path / "model")])
    assert not (tmp_path / "model").exists()


def test_refresh_with_empty_increment_keeps_all_rows(spark, small, empty, tmp_path):
    main(["refresh", small, empty, str(tmp_path)])
    statement = f"SELECT *, 'kept' AS change_kind FROM ({tables_sql.CONSOLIDATED_BASE})"
    assert_matches_sql(ConsolidatedStore(spark, str(tmp_path)).read(), small, statement)


def test_ingested_files_can_be_used_as_source_tables(spark, medium, tmp_path):
    staging_dir, direct_dir, stepwise_dir = (
        str(tmp_path / name) for name in ("tables", "direct", "stepwise")
    )
    main(["ingest", medium, staging_dir])
    main(["consolidate", staging_dir, stepwise_dir])
    main(
        [
            "etl",
            "a folder that need not be read again",
            direct_dir,
            "--staging",
            staging_dir,
        ]
    )
    assert not read_table(spark, direct_dir).isEmpty()
    assert_same_rows(read_table(spark, stepwise_dir), read_table(spark, direct_dir))


@pytest.mark.parametrize(
    "name, statement",
    {
        "late_by_month": reports_sql.LATE_BY_MONTH,
        "stream_late_by_state": streams_sql.STATE_RATES,
    }.items(),
    ids=["report", "stream"],
)
def test_query_writes_result_to_output_folder(spark, small, tmp_path, name, statement):
    main(["query", name, small, "--output", str(tmp_path)])
    assert_matches_sql(read_table(spark, str(tmp_path / "result")), small, statement)


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main([command.__name__.replace("_", "-"), "--help"])
    assert exc_info.value.code == 0 and command.__doc__[:30] in capsys.readouterr().out


def test_query_accepts_supported_options_and_rejects_others(spark, small, tmp_path):
    main(
        [
            "query",
            "tune_holdout",
            small,
            "--trees",
            "1",
            "--trials",
            "2",
            "--output",
            str(tmp_path),
        ]
    )
    assert [
        trial.trees for trial in read_table(spark, str(tmp_path / "result")).collect()
    ] == [1, 1]
    with pytest.raises(ValueError, match="late_by_month takes no --files-per-batch"):
        main(["query", "late_by_month", small, "--files-per-batch", "1"])


def test_every_query_has_docstring():
    assert all(query.__doc__ for query in all_queries().values())
