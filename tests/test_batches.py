"""Batches of runs: the rows drawn, and failures that stay with their run."""

import pytest

from pairsmith.operators import dedup
from pairsmith.operators.backends import BackendSpec
from pairsmith.plans import outputs, run_jobs
from pairsmith.sources.tables import read_table


def test_submitted_specs_leave_one_run_for_each_output(spark, root, tmp_path):
    failures = str(tmp_path / "failed")
    records = run_jobs.run_submitted_specs(spark, root, str(tmp_path / "out"), BackendSpec("digest", {}), failures).collect()
    failed, specs = {r.run_id: r.reason for r in spark.read.parquet(failures).collect()}, run_jobs.load_specs(spark, root)
    assert failed[9341] == "no_template" and not failed.keys() & {r.run_id for r in records}
    owner = {}
    for r in {r.run_id for r in records}:
        assert owner.setdefault((specs[r].output_dir, specs[r].experiment_name, specs[r].fmt), r) == r
    assert all((r.row_id is None) == (specs[r.run_id].dataset_type == "kaggle") == (r.record_no is not None) for r in records)


def test_a_run_without_its_template_stops_before_any_request(spark, root, tmp_path):
    with pytest.raises(ValueError, match="99999"):
        run_jobs.generate_dataset_http(spark, root, run_id=9341)
