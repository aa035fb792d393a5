from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedlens.cli import build_parser, main
from feedlens.operators.bands import BandRule
from feedlens.periods import Period
from feedlens.plans.catalog import JOBS
from feedlens.sources.schemas import SchemaMismatch
from tests.datasets import make_feed_events, write_tables
from tests.support import collect_sorted_rows


def parse_command(command: str):
    return build_parser().parse_args(command.split())


def test_every_job_supports_help(capsys):
    parser = build_parser()
    for command in [[], *([job] for job in JOBS)]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([*command, "--help"])
    assert "Publish yesterday's feed figures" in capsys.readouterr().out


def test_options_are_parsed_into_typed_values():
    options = parse_command(
        "linearized_report --data in --output out --period 2022-01-02 --pairs 0:3,5:4"
    )
    assert options.period == Period.of_days(date(2022, 1, 2), date(2022, 1, 2))
    assert options.pairs == ((0, 3), (5, 4))
    assert parse_command("iqr_bands --data in --rule 2.5:9").rule == BandRule(2.5, 9)


def test_run_time_defaults_to_current_time():
    run_time = parse_command("monitor --data in --output out").run_time
    assert timedelta(0) <= datetime.now(UTC) - run_time < timedelta(minutes=1)


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("monitor --data in", "--output"),
        ("pooled_ctr --data in --period June", "FIRST_DAY..LAST"),
    ],
)
def test_invalid_arguments_print_usage_error(capsys, command, complaint):
    with pytest.raises(SystemExit, match="2"):
        parse_command(command)
    assert complaint in capsys.readouterr().err.splitlines()[-1]


def test_misspelled_column_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(pa.table({"receiverid": [1]}), tmp_path / "message_actions.parquet")
    with pytest.raises(SchemaMismatch, match="receiver_id is missing"):
        main(["messages_sent", "--data", str(tmp_path)])


def test_job_result_is_printed_and_saved(spark, tmp_path, output, capsys):
    data_dir = write_tables(
        tmp_path, feed_actions=make_feed_events(1, 3, 0) + make_feed_events(2, 1, 0)
    )
    query = "SELECT count(*) AS seen FROM {db}.feed_actions WHERE user_id = :who"
    options = ["--text", query, "--parameters", "who:int=1", "--save", output]
    main(["sql_query", "--data", data_dir, *options])
    assert collect_sorted_rows(spark.read.parquet(output)) == [(3,)]
    assert "|seen|" in capsys.readouterr().out
