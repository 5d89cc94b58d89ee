"""The command line runs a job by name and writes its result to a new folder."""

from __future__ import annotations

import os
import tempfile

import pytest

from shopframe import cli
from tests.conftest import table_dir


def test_run_writes_result(spark, work_dir):
    out = os.path.join(tempfile.mkdtemp(dir=work_dir.replace("file:", "")), "region_margin")
    assert cli.main(["run", "region_margin", "--data", table_dir("sf0.001"), "--out", out]) == 0
    assert spark.read.parquet(out).columns[0] == "region"
    with pytest.raises(Exception):
        cli.main(["run", "region_margin", "--data", table_dir("sf0.001"), "--out", out])


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        cli.find_job("no_such_job", cli.BATCH_MODULES)
