"""Tests for the command-line interface."""

import pytest

from shelfline.cli import main
from shelfline.jobs import JOBS


def test_lists_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


@pytest.mark.parametrize(
    "arguments", [["shop_export"], ["key_match", "--batches", "2"], ["no_such_job"]]
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["run", *arguments, "--data", "in", "--output", "out"])
