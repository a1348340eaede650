from pathlib import Path

import pytest

from starhouse import cli
from tests.support.compare import to_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_passes_options_to_job_and_writes_result(spark, newsroom_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    period_args = ["--first-day", "2026-02-01", "--last-day", "2026-02-28"]
    cli.main(
        [
            "readership_by_period",
            "--source-dir",
            newsroom_dir,
            *period_args,
            "--output",
            output_dir,
        ]
    )
    assert to_sorted_rows(spark.read.parquet(output_dir)) == [
        (2026, 2, "February", 5, 1140)
    ]


def test_parses_list_option_and_prints_result(newsroom_dir, capsys):
    cli.main(
        [
            "surrogate_keys",
            "--source-dir",
            newsroom_dir,
            "--cutoffs",
            "2026-02-01",
            "2026-03-01",
        ]
    )
    assert "|10|3|10|" in capsys.readouterr().out.replace(" ", "")


def test_missing_source_dir_is_usage_error(capsys):
    with pytest.raises(SystemExit):
        cli.main(["workflow_summary"])
    assert "--source-dir" in capsys.readouterr().err


def test_expect_empty_exits_nonzero_when_check_returns_rows(newsroom_dir, awkward_dir):
    cli.main(["check_status_range", "--source-dir", newsroom_dir, "--expect-empty"])
    with pytest.raises(SystemExit, match="1"):
        cli.main(["check_status_range", "--source-dir", awkward_dir, "--expect-empty"])


def test_readme_lists_every_non_recipe_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    job_names = [
        name
        for name, job in cli.find_jobs().items()
        if not job.__module__.startswith("starhouse.recipes")
    ]
    assert [name for name in job_names if name not in readme] == []
