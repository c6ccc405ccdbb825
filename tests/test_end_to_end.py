"""End-to-end CLI tests of the stage lifecycle, using the default data sizes."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from stagewright import Dataset
from stagewright.cli import main
from stagewright.operators.reconcile import compare_rows
from stagewright.star import TABLES
from tests.support import get_data_folder

TABLE_NAMES = [table.name for table in TABLES]
VIEW_NAMES = [f"{name}_a" for name in TABLE_NAMES]


def location(dataset: Dataset) -> str:
    return f"{dataset.name}={dataset.root}"


@pytest.fixture
def both(dataset, stage) -> list[str]:
    args = ["--source", location(dataset), "--stage", location(stage.store)]
    main(["setup", *args])
    return args


def test_rejects_unknown_strategy(stage):
    with pytest.raises(SystemExit):
        main(
            [
                "load",
                "incremental",
                "replace",
                "--source",
                ".",
                "--stage",
                location(stage.store),
            ]
        )


def test_job_writes_output_and_does_not_overwrite_existing_folder(spark, tmp_path):
    args = [
        "job",
        "count_modified",
        get_data_folder("sf0.001"),
        "--output",
        str(tmp_path / "out"),
    ]
    main(args)
    with pytest.raises(Exception, match="already exists"):
        main(args)
    assert spark.read.parquet(str(tmp_path / "out")).count() == 4


def test_new_process_resumes_from_metastore(tmp_path):
    common_args = [
        "--source",
        get_data_folder("sf0.001"),
        "--stage",
        f"stage={tmp_path / 'stage'}",
    ]
    common_args += ["--include", "dict1_data", "dict2_data"]

    def run_in_subprocess(*commands: list[str]) -> list[str]:
        script = f"from stagewright.cli import main\nfor command in {commands}: main(command)"
        environment = {**os.environ, "PYTHONPATH": str(Path(__file__).parents[1])}
        result = subprocess.run(
            [sys.executable, "-c", script],
            cwd=tmp_path,
            env=environment,
            capture_output=True,
            text=True,
            timeout=600,
        )
        assert result.returncode == 0, result.stderr[-2000:]
        return [line for line in result.stdout.splitlines() if "LoadReport" in line]

    _, first_report = run_in_subprocess(
        ["load", *common_args],
        ["load", "incremental", *common_args],
        ["views", *common_args[2:]],
    )
    merge_cmd = ["load", "incremental", "merge", *common_args]
    counts_cmd = ["counts", common_args[3]]
    second_report, _ = run_in_subprocess(
        merge_cmd, counts_cmd, ["load", *common_args], counts_cmd
    )
    assert "'dict1_data': 0" not in first_report
    assert "'dict1_data': 0" in second_report and "'dict2_data': 0" in second_report
