import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairsmith.functions import templates
from pairsmith.plans import outputs, run_jobs as R
from pairsmith.plans.storage import scratch_path
from tests.oracle import connect, rows_of_spark


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_validate_run_specs_codes(spark, root):
    got = {r.run_id: list(r.errors) for r in R.validate_run_specs(spark, root).collect()}
    assert got[9000] == []
    assert got[9033] == ["bad_dataset_type"]
    assert got[9077] == ["bad_file_format"]
    assert got[9121] == ["bad_output_format"]
    assert got[9187] == ["negative_cap"]
    assert got[9275] == ["bad_template"]
    assert got[9341] == ["no_template"]
    assert got[9407] == ["bad_model_type"]
    assert got[9517] == ["no_files"]
    assert got[9539] == ["missing_text_column"]
    assert got[9385] == []  # an unknown torch dtype means float16, not an error
    assert all(e == sorted(set(e)) for e in got.values())


def test_source_dispatch_counts_and_errors(spark, root):
    got = {r.run_id: (r.source, r.n_rows, r.error) for r in R.source_dispatch(spark, root).collect()}
    con = connect(root)
    hub = dict(con.sql(
        "SELECT r.run_id, count(s.row_id) FROM run_specs r LEFT JOIN source_rows s "
        "ON s.dataset = r.dataset_name AND s.subset IS NOT DISTINCT FROM r.subset AND s.split = coalesce(r.split, 'train') "
        "WHERE r.dataset_type = 'huggingface' GROUP BY r.run_id"
    ).fetchall())
    for run_id, n in hub.items():
        assert got[run_id] == ("huggingface", n, None)
    assert got[9033][2] == "unknown_type" and got[9033][1] is None
    assert got[9077][2] == "unknown_format"
    assert got[9517][2] == "no_files"
    assert got[9000][2] == "not_found"
    assert got[9088][0] == "kaggle" and got[9088][1] > 0


def _check_run_output(rows, spec_template, echo, dedup=True):
    texts = [r.instruction for r in rows]
    if dedup:
        assert len(texts) == len(set(texts))
    for r in rows:
        prompt = templates.fill(spec_template, "None" if r.instruction is None else r.instruction)
        assert r.prompt == prompt
        digest = "r-" + md5(prompt)
        assert r.generated_response == (prompt + digest if echo else digest)


def test_generate_dataset_laws(spark, root):
    spec = R.first_valid(spark, root, lambda s: s.dataset_type == "huggingface" and not s.is_http)
    out = R.generate_dataset(spark, root)
    rows = out.collect()
    loaded = connect(root).sql(
        f"SELECT count(*), count(DISTINCT instruction) + max(CASE WHEN instruction IS NULL THEN 1 ELSE 0 END) "
        f"FROM source_rows WHERE dataset = '{spec.dataset_name}' AND split = '{spec.split or 'train'}' "
        f"AND subset IS NOT DISTINCT FROM {repr(spec.subset) if spec.subset else 'NULL'}"
    ).fetchall()[0]
    assert 0 < len(rows) <= min(loaded[0], spec.max_samples or loaded[0])
    if (spec.max_samples or 0) >= loaded[0] and (spec.num_samples or 0) >= loaded[0]:
        assert len(rows) == loaded[1]
    _check_run_output(rows, spec.template, echo=spec.model_type in ("hf_transformers", "unsloth"), dedup=spec.dedup)
    assert out.columns[-2:] == ["generated_response", "prompt"]


def test_generate_dataset_http_laws(spark, root):
    spec = R.first_valid(spark, root, lambda s: s.dataset_type == "huggingface" and s.is_http)
    _check_run_output(R.generate_dataset_http(spark, root).collect(), spec.template, echo=False, dedup=spec.dedup)


def test_generate_dataset_bundle_laws(spark, root):
    spec = R.first_valid(spark, root, lambda s: s.dataset_type == "kaggle" and not s.is_http)
    out = R.generate_dataset_bundle(spark, root)
    assert out.columns == ["id", "text", "label", "source", "file_name", "record_no", "generated_response", "prompt"]
    rows = out.collect()
    assert rows
    if spec.dedup:
        assert len({r.text for r in rows}) == len(rows)
    assert {r.file_name for r in rows} <= set(spec.bundle_files)
    for r in rows:
        prompt = templates.fill(spec.template, "None" if r.text is None else r.text)
        assert r.prompt == prompt


def test_the_default_run_is_one_whose_source_is_there(spark, tmp_path):
    def save(name, rows, schema, **constants):
        table = spark.createDataFrame(rows, schema).withColumns({c: F.lit(v) for c, v in constants.items()})
        table.write.parquet(str(tmp_path / f"{name}.parquet"))

    save("prompt_templates", [(1, "Explain: {text}")], "template_id int, template string")
    save("source_rows", [(1, "a/b", None, "train", "s", 1, "x")],
         "row_id long, dataset string, subset string, split string, shard string, line_no long, text string")
    save("bundle_lines", [(n, "o/b", "train.csv", n, line) for n, line in enumerate(["id,text", "7,one", "8,two"], 1)],
         "line_id long, bundle string, file_name string, line_no long, line string")
    save("run_specs", [(1, "kaggle", "o/b", ["train.csv", "extra.csv"], None, None), (2, "kaggle", "o/b", ["train.csv"], None, None),
                       (3, "huggingface", None, None, "a/b", "test"), (4, "huggingface", None, None, "a/b", None)],
         "run_id long, dataset_type string, bundle string, bundle_files array<string>, dataset_name string, split string",
         experiment_name="e", template_id=1, model_type="vllm", text_column="text")
    root = str(tmp_path)
    assert {(r.id, r.text) for r in R.generate_dataset_bundle(spark, root).collect()} == {(7, "one"), (8, "two")}
    assert [r.row_id for r in R.generate_dataset(spark, root).collect()] == [1]
    with pytest.raises(ValueError, match="extra.csv"):
        R.generate_dataset_bundle(spark, root, run_id=1)


def test_stage_counts_bounds(spark, root):
    got = {}
    for r in R.run_stage_counts(spark, root).collect():
        got.setdefault(r.run_id, {})[r.stage] = r.n_rows
    dispatch = {r.run_id: r.n_rows for r in R.source_dispatch(spark, root).collect()}
    specs = R.load_specs(spark, root)
    for run_id, c in got.items():
        spec = specs[run_id]
        assert c["loaded"] == dispatch[run_id]
        cap = spec.max_samples if spec.max_samples and spec.max_samples > 0 else c["loaded"]
        assert c["capped"] == min(c["loaded"], cap)
        n = spec.num_samples if spec.num_samples and spec.num_samples > 0 else c["capped"]
        assert c["sampled"] == min(c["capped"], n)
        assert (c["sampled"] > 0) <= (c["deduplicated"] >= 1) and c["deduplicated"] <= c["sampled"]
        assert c["prompted"] == c["saved"] == c["deduplicated"]


@pytest.mark.parametrize("job", [R.sink_jsonl, R.sink_parquet, R.sink_json_array])
def test_sink_round_trip_is_exact(spark, odd_root, job):
    assert Counter(rows_of_spark(job(spark, odd_root))) == Counter(rows_of_spark(R.stand_in_output(spark, odd_root)))


def test_json_array_files_are_each_one_array(spark, root, tmp_path):
    import glob
    import json

    path = str(tmp_path / "out.json")
    outputs.write(R.stand_in_output(spark, root).repartition(5), path, "json")
    parts = glob.glob(f"{path}/part-*")
    assert parts
    total = 0
    for part in parts:
        with open(part, encoding="utf-8") as f:
            doc = json.load(f)
        assert isinstance(doc, list)
        total += len(doc)
    assert total == 1500


def test_sink_csv_reads_back_as_text(spark, odd_root):
    got = R.sink_csv(spark, odd_root)
    src = R.stand_in_output(spark, odd_root)
    rendered = src.select(
        *[
            (F.to_json(F.col(f.name)) if f.dataType.typeName() in ("array", "struct") else
             F.when(~F.isnan(F.col(f.name)), F.col(f.name).cast("string")) if f.dataType.typeName() == "double" else
             F.col(f.name).cast("string")).alias(f.name)
            for f in src.schema.fields
        ]
    )
    empty_as_null = rendered.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in rendered.columns])
    assert Counter(rows_of_spark(got)) == Counter(rows_of_spark(empty_as_null))


def test_lookup_skips_incomplete_and_missing(spark, root):
    out_dir = scratch_path(spark, "outputs")
    with pytest.raises(FileNotFoundError, match="exp_none"):
        outputs.find(spark, out_dir, "exp_none")
    rows = R.stand_in_output(spark, root).limit(10)
    outputs.save(rows, out_dir, "exp", "csv")
    outputs.save(rows, out_dir, "exp", "parquet")
    assert outputs.find(spark, out_dir, "exp")[1] == "csv"
    assert outputs.find(spark, out_dir, "exp", "parquet")[1] == "parquet"


@pytest.mark.parametrize("job", [R.sink_jsonl, R.sink_parquet, R.sink_json_array])
def test_sink_round_trip_matches_sql(spark, root, job):
    from tests.oracle import assert_same

    assert_same(job(spark, root), connect(root), R.STAND_IN_OUTPUT_SQL)


def test_command_line_runs_a_spec(spark, root, tmp_path, capsys):
    import json

    from pairsmith.__main__ import main

    spec = R.first_valid(spark, root, lambda s: s.dataset_type == "huggingface" and not s.is_http)
    assert main(["run", "--tables", root, "--run-id", str(spec.run_id), "--output-root", str(tmp_path),
                 "--dry-run"]) == 0
    counts = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert counts["run_id"] == spec.run_id and counts["saved"] > 0
    assert main(["validate", "--tables", root]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == 60 and json.loads(lines[0])["run_id"] == 9000


def test_source_dispatch_counts_present_local_files(spark, root, tmp_path):
    folder = tmp_path / "data" / "local"
    folder.mkdir(parents=True)
    (folder / "upload_000.csv").write_text("text\na\nb\nc\n", encoding="utf-8")
    got = {r.run_id: (r.n_rows, r.error) for r in R.source_dispatch(spark, root, files_root=str(tmp_path)).collect()}
    assert got[9000] == (3, None)
    assert got[9011] == (None, "not_found")
