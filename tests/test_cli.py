import uuid

import pytest

from innkeep.__main__ import main
from innkeep.plans.scores import best_score_gate
from innkeep.sources.tables import read_table as read_raw
from tests.conftest import data_dir


def test_cli_runs_a_job_and_writes_its_result(spark, scratch):
    main(["best_score_gate", "--data", data_dir("sf0.001"), "--out", scratch + "/gate"])
    assert spark.read.parquet(scratch + "/gate").columns == ["run_id", "best_accuracy", "decision"]


def test_cli_daily_load_needs_a_date(spark, scratch):
    with pytest.raises(SystemExit):
        main(["daily_booking_load", "--data", data_dir("sf0.001"), "--target", scratch + "/d"])
    main(["daily_booking_load", "--data", data_dir("sf0.001"), "--target", scratch + "/d", "--date", "2022-01-01"])
    days = {r[0].isoformat() for r in spark.read.parquet(scratch + "/d").select("ingest_date").distinct().collect()}
    assert days == {"2022-01-01"}


def test_cli_rejects_a_target_for_a_report(spark, scratch):
    with pytest.raises(SystemExit):
        main(["best_score_gate", "--data", data_dir("sf0.001"), "--target", scratch + "/t"])


def test_cli_runs_a_stream_and_names_missing_options(spark, scratch, capsys):
    logs = read_raw(spark, data_dir("sf0.001"), "ticket_log")
    logs.write.parquet(f"{scratch}/landing")
    options = ["ticket_current_status_stream", "--source", f"{scratch}/landing", "--target", f"{scratch}/status"]
    with pytest.raises(SystemExit):
        main(options)
    assert "needs --checkpoint" in capsys.readouterr().err
    main([*options, "--checkpoint", f"{scratch}/progress", "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() == logs.where("status_time IS NOT NULL").select("ticket_id").distinct().count()
