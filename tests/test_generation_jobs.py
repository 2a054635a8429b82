import hashlib
import os
from types import SimpleNamespace

import pytest

from pairsmith.operators import backends, inference
from pairsmith.operators.backends import Backend, BackendSpec, REGISTRY, TransformersBackend
from pairsmith.plans import generation_jobs as G
from tests.oracle import assert_same, connect

CASES = [
    (G.generate, G.STAND_IN_RESPONSES_SQL),
    (G.generate_minibatch, G.ECHOED_STAND_IN_RESPONSES_SQL),
    (G.generate_bulk, G.STAND_IN_RESPONSES_SQL),
    (G.generate_rowwise, G.ECHOED_STAND_IN_RESPONSES_SQL),
    (G.generate_seeded, G.SEEDED_STAND_IN_RESPONSES_SQL),
    (G.generate_http, G.STAND_IN_RESPONSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), connect(root), sql)


def test_unknown_backend_is_rejected_before_any_job():
    with pytest.raises(ValueError, match="no backend is called"):
        BackendSpec("onnx")


def test_backend_must_be_loaded():
    backend = TransformersBackend({"model_name": "m"})
    with pytest.raises(RuntimeError, match="not loaded"):
        backend.generate(["x"])


def test_missing_runtime_fails_on_load():
    for name in ("vllm", "unsloth"):
        with pytest.raises(ImportError):
            REGISTRY[name]({"model_name": "m"}).load()


def test_unknown_torch_dtype_means_float16():
    assert TransformersBackend({"torch_dtype": "bf16"}).torch_dtype_name() == "float16"
    assert TransformersBackend({"torch_dtype": "bfloat16"}).torch_dtype_name() == "bfloat16"


def test_a_task_sees_only_its_own_gpus(monkeypatch):
    assigned = SimpleNamespace(resources=lambda: {"gpu": SimpleNamespace(addresses=["2", "5"])})
    monkeypatch.setattr(backends.TaskContext, "get", lambda: assigned)
    monkeypatch.setenv("CUDA_VISIBLE_DEVICES", "0,1,2,3,4,5")
    assert backends.own_gpus() == ["2", "5"] and os.environ["CUDA_VISIBLE_DEVICES"] == "2,5"


def test_task_count_grows_with_the_rows_and_fills_all_slots(spark):
    slots = spark.sparkContext.defaultParallelism
    assert inference.task_count(spark.range(3), rows_per_task=10) == slots
    assert inference.task_count(spark.range(10 * slots + 1), rows_per_task=10) == slots + 1


class ShortBackend(Backend):
    """Returns one response too few per batch."""

    def _load_runtime(self):
        pass

    def _generate(self, prompts, seeds):
        return ["x"] * (len(prompts) - 1)


def test_wrong_number_of_responses_fails_the_job(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "row_id long, prompt string")
    with pytest.raises(Exception, match="responses for"):
        inference.generate(df, BackendSpec(ShortBackend, {})).collect()


def test_responses_do_not_depend_on_partitioning(spark, root):
    rows = G.prompted_rows(spark, root)
    spec = BackendSpec("digest", {})
    a = inference.generate(rows.coalesce(1), spec).select("row_id", "generated_response").collect()
    b = inference.generate(rows, spec, partitions=7).select("row_id", "generated_response").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    sample = a[0]
    prompt = rows.where(f"row_id = {sample.row_id}").first().prompt
    assert sample.generated_response == "r-" + hashlib.md5(prompt.encode()).hexdigest()


def test_saved_responses_are_not_recomputed(spark, root):
    out = G.generate(spark, root)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "PythonMapInArrow" not in plan and "MapInArrow" not in plan


class RecordingBackend(Backend):
    """Test backend that records loads, unloads and prompts as marker files,
    and fails on the made-up prompt 'boom'."""

    batch_size = 3

    def _load_runtime(self):
        import os
        import uuid

        self._id = uuid.uuid4().hex
        open(os.path.join(self.options["folder"], f"load-{self._id}"), "w").close()

    def _generate(self, prompts, seeds):
        import os
        import uuid

        if "boom" in prompts:
            raise RuntimeError("backend failed")
        with open(os.path.join(self.options["folder"], f"call-{uuid.uuid4().hex}"), "w") as f:
            f.write("\n".join(prompts))
        return ["ok"] * len(prompts)

    def _release_runtime(self):
        import os

        if getattr(self, "_id", None):
            open(os.path.join(self.options["folder"], f"unload-{self._id}"), "w").close()


def _markers(folder, kind):
    import glob
    import os

    return sorted(os.path.basename(p).split("-", 1)[1] for p in glob.glob(f"{folder}/{kind}-*"))


def test_one_load_per_task_one_call_per_row(spark, tmp_path):
    folder = str(tmp_path)
    df = spark.createDataFrame([(i, f"p{i}") for i in range(40)], "row_id long, prompt string").repartition(5)
    out = inference.generate(df, BackendSpec(RecordingBackend, {"folder": folder})).collect()
    assert len(out) == 40
    loads, unloads = _markers(folder, "load"), _markers(folder, "unload")
    assert loads == unloads and len(loads) == 5
    import glob

    prompts = [p for path in glob.glob(f"{folder}/call-*") for p in open(path).read().split("\n")]
    assert sorted(prompts) == sorted(f"p{i}" for i in range(40))


def test_backend_released_after_failure(spark, tmp_path):
    folder = str(tmp_path)
    df = spark.createDataFrame([(1, "a"), (2, "boom")], "row_id long, prompt string").coalesce(1)
    with pytest.raises(Exception, match="backend failed"):
        inference.generate(df, BackendSpec(RecordingBackend, {"folder": folder})).collect()
    assert _markers(folder, "load") and _markers(folder, "load") == _markers(folder, "unload")
