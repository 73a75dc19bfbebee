"""Test that every documented CLI command dispatches to its job with the required options."""

import re
from pathlib import Path
from unittest.mock import Mock, create_autospec

import pytest

from nextread import cli

JOB_TABLE = (
    (Path(__file__).parents[1] / "README.md")
    .read_text()
    .split("## Jobs")[1]
    .split("| Variant")[0]
)
COMMANDS = re.findall(r"^\| `([a-z-]+)` \|", JOB_TABLE, re.MULTILINE)
REQUIRED_OPTIONS = {
    "ingest": ["--delivery", "new.csv"],
    "stream": ["--table", "click_log"],
}


@pytest.mark.parametrize("command", COMMANDS)
def test_command_dispatches_to_job(command, monkeypatch):
    job_names = [name for name in vars(cli) if name.startswith("run_")] + [
        "deliveries",
        "stored_sequence_vectors",
    ]
    job_mocks = {name: create_autospec(getattr(cli, name)) for name in job_names}
    dependency_names = ("build_session", "RawInputs", "Workspace", "read_features")
    for name, mock in (job_mocks | {name: Mock() for name in dependency_names}).items():
        monkeypatch.setattr(cli, name, mock)
    monkeypatch.setitem(
        cli.STREAMS, "click_log", job_mocks.setdefault("stream", Mock())
    )

    cli.main(
        [
            command,
            "--input",
            "raw",
            "--workspace",
            "run",
            *REQUIRED_OPTIONS.get(command, []),
        ]
    )
    assert any(job.mock_calls for job in job_mocks.values())


def test_every_command_is_documented(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert sorted(
        re.findall(r"^ {4}([a-z-]+)", capsys.readouterr().out, re.MULTILINE)
    ) == sorted(COMMANDS)
