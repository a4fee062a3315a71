from __future__ import annotations

import pytest

from carbonledger.__main__ import find_job, main


def test_runs_a_job_and_writes_its_result(spark, data_root, tmp_path):
    out = str(tmp_path / "zones")
    main(["zone_intensity", f"{data_root}/sf0.001", "--out", out])
    assert spark.read.parquet(out).columns == ["geographic_zone", "total_co2_kg", "project_count", "co2_per_project_kg"]


def test_unknown_job_is_refused():
    with pytest.raises(SystemExit):
        find_job("no_such_job")
