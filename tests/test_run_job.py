"""Jobs started by name with path arguments."""

import os

import run_job
from quarry.plans import flights as fl


def test_jobs_run_by_name(spark, small_dir, tmp_out, capsys):
    out = os.path.join(tmp_out, "top")
    assert run_job.main(["top_aircraft", f"{small_dir}/flights.parquet", out]) == 0
    assert sorted(spark.read.parquet(out).collect()) == sorted(fl.top_aircraft(spark, small_dir).collect())
    out = os.path.join(tmp_out, "profile")
    assert run_job.main(["client_profile", f"{small_dir}/shop_clients.parquet", f"report_path={out}"]) == 0
    assert spark.read.parquet(out).count() == 9


def test_unknown_jobs_and_wrong_arguments_are_refused(capsys):
    assert run_job.main([]) == 2 and run_job.main(["no_such_job"]) == 2
    assert run_job.main(["top_aircraft", "only_one_path"]) == 2
    assert "top_aircraft flights_path result_path" in capsys.readouterr().err
