"""Tests for the rebuild from CSV dumps and its command-line interface."""

import pytest

from criticlens import cli
from criticlens.jobs import rebuild
from criticlens.sources.tables import read_table
from tests.support import review, write_table


def test_rerunning_stage_invalidates_downstream_stages(warehouse, monkeypatch):
    calls = []
    for stage in rebuild.STAGES:
        monkeypatch.setitem(
            rebuild.STAGES, stage, lambda _, stage=stage: calls.append(stage)
        )
    job = rebuild.Rebuild(warehouse)
    for stage in (*rebuild.STAGES, "build", "train-anomaly"):
        job.run_stage(stage)
    assert len(calls) == 7 and job.pending() == [
        "train-sentiment",
        "train-score",
        "train-anomaly",
    ]


@pytest.mark.parametrize(
    "command", ["build", "train-score", "train-anomaly", "metrics"]
)
def test_command_exits_with_error_on_missing_input(warehouse, command):
    with pytest.raises(SystemExit, match="first"):
        cli.main([command, "--warehouse", warehouse.root])
