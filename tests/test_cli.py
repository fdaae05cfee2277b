"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

import noonarc
from noonarc import Settings
from noonarc.cli import main
from noonarc.plans import findings
from noonarc.plans.catalog import JOBS
from tests.comparing import assert_same_rows


def test_passes_parameters_and_settings_to_job(spark, odd_dir, tmp_path):
    main(
        [
            "top_anomalous_days",
            odd_dir,
            "--count",
            "2",
            "--train-days",
            "1,45",
            "--save",
            f"{tmp_path}/top",
        ]
    )
    expected = findings.top_anomalous_days(
        spark, odd_dir, count=2, settings=Settings(train_days=(1, 45))
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/top"), expected)
    with pytest.raises(FileExistsError):
        main(["top_anomalous_days", odd_dir, "--save", f"{tmp_path}/top"])


def test_every_job_has_help(capsys):
    for name, job in JOBS.items():
        with pytest.raises(SystemExit):
            main([name, "--help"])
        assert job.__doc__.splitlines()[0] in capsys.readouterr().out


def test_readme_lists_every_job():
    readme = (Path(noonarc.__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"| `{name}` |" not in readme] == []


def test_job_runs_without_package_installed_on_executors(odd_dir, tmp_path):
    script = "import sys; sys.path.append(sys.argv[1]); from noonarc.cli import main; main(sys.argv[2:])"
    args = [
        str(Path(noonarc.__file__).parents[1]),
        "feature_subspace_scores",
        odd_dir,
        "--master",
        "local[2]",
    ]
    result = subprocess.run(
        [sys.executable, "-c", script, *args],
        cwd=tmp_path,
        capture_output=True,
        timeout=300,
    )
    assert b"reconstruction_error" in result.stdout, result.stderr.decode()
