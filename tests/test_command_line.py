"""Test the command-line interface and settings validation."""

import pytest

from stationwatch.cli import main
from stationwatch.deployment import MONITORS, Deployment
from stationwatch.plans.catalog import PLANS
from stationwatch.settings import Settings
from tests.support import line, collect_sorted_rows


def test_pipeline_runs_end_to_end(spark, home, tmp_path, capsys):
    lines = "".join(
        f"{line('A', hour, value)}\n"
        for hour, value in enumerate([10.0, 10.0, 10.0, 18.0])
    )
    input_dir = tmp_path / "inbox"
    settings_path = tmp_path / "settings.toml"
    input_dir.mkdir()
    (input_dir / "a.csv").write_text(f"a header\n{lines}")
    settings_path.write_text(
        f"home = '{home}'\n[feeder]\nfolder = '{input_dir}'\n[analyzer]\nthreshold = 9\n"
    )

    def run_cli(*arguments: str) -> str:
        main(["--settings", str(settings_path), *arguments])
        return capsys.readouterr().out

    assert "5 records" in run_cli("feed")
    run_cli("analyze", "--threshold", "0.3")
    assert run_cli("show", "alerts").count("ALARM!!") == 1
    assert "too_few_fields" in run_cli("show", "quarantine")
    assert "4 records" in run_cli("aggregate", "2008", "3")
    run_cli("monitor", "current_conditions")
    assert "|18.0" in run_cli("show", "current_conditions")
    run_cli("compact")
    assert run_cli("lookup", "A").count("2008-03-01") == 4

    run_cli("show", "monthly", "--output", f"{tmp_path}/monthly")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/monthly"), "wsid", "mean", "variance"
    ) == [("A", 12, 12)]
    run_cli("export", "2008", "3", f"{tmp_path}/export")
    assert (
        "".join(path.read_text() for path in (tmp_path / "export").glob("part-*"))
        == lines
    )

    assert "published 0" in run_cli("repair") and "unrepairable" in run_cli(
        "show", "repairs"
    )
    assert run_cli("expire", "2008", "4").count("no longer needed") == 1
    assert "2008-03-01" not in run_cli("lookup", "A")


def test_plans_are_listed_and_run_by_name(spark, sample_dir, capsys):
    main(["plans"])
    assert [text.split()[0] for text in capsys.readouterr().out.splitlines()] == list(
        PLANS
    )
    main(["run", "yearly_temperature_stats", sample_dir, "--rows", "3"])
    assert "only showing top 3 rows" in capsys.readouterr().out


def test_monitor_results_are_empty_before_first_run(spark, home):
    deployment = Deployment(spark, Settings(home))
    assert [
        name for name in MONITORS if not deployment.monitor(name).result().isEmpty()
    ] == []


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ("--home h aggregate 2008", "required: month"),
        ("--home h aggregate 2008 March", "invalid int"),
        ("aggregate 2008 3", "name a home folder"),
        ("--home h analyze --window 3 --slide 2", "multiple of its slide"),
        ("--home h analyze --threshold -1", "must not be negative"),
        ("--settings absent.toml feed", "bad settings"),
    ],
)
def test_rejects_invalid_arguments(arguments, complaint, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(arguments.split())
    assert complaint in capsys.readouterr().err


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "settings.toml").write_text("[analyzer]\ntreshold = 0.5\n")
    with pytest.raises(TypeError, match="treshold"):
        Settings.from_file(str(tmp_path / "settings.toml"))
