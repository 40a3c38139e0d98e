"""The command line runs jobs in the active session."""

import json

from tripflow.__main__ import main


def test_build_then_check_suite(spark, sf, scratch, capsys):
    assert main(["build-warehouse", "--source", sf, "--target", scratch]) == 0
    built = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert built["mart_rows"] > 0
    assert main(["check-suite", "--source", sf, "--target", scratch]) == 0
    checked = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert checked == {"tests": 17, "failed": 0}


def test_stage_window(spark, sf, scratch, capsys):
    assert main(["stage-window", "--source", sf, "--target", scratch,
                 "--start", "2024-10-01", "--end", "2024-10-08"]) == 0
    out = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert out["report_rows"] > 0


def test_ingest_then_rerun_adds_nothing(spark, sf, scratch, capsys):
    args = ["ingest", "--source", sf, "--target", scratch, "--first", "2024-01",
            "--last", "2024-02", "--services", "green"]
    assert main(args) == 0
    first = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert main(args) == 0
    again = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert first == {"files_landed": 2} and again == {"files_landed": 0}
