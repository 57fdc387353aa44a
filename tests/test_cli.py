"""The command-line entry lists reports and writes one."""

from __future__ import annotations

import os
import tempfile

from adtrail.__main__ import main, report_names
from tests.conftest import data_dir


def test_list_names_every_report(capsys):
    assert main(["--list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == report_names() and "last_paid_click_mart" in printed


def test_report_written_to_a_run_folder(spark, capsys):
    out = tempfile.mkdtemp(prefix="adtrail-cli-")
    assert main(["lead_close_p90_by_medium", data_dir("sf0.001"), "--out", out]) == 0
    path = capsys.readouterr().out.strip().splitlines()[-1]
    assert path.startswith(os.path.join(out, "lead_close_p90_by_medium", "run="))
    assert spark.read.parquet(path).columns == ["utm_medium", "days_p90", "n_leads"]
