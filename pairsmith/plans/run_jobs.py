"""Named jobs over run specs: validation, source resolution, whole runs,
stage counts and the sink round trips.

Run specs and prompt templates are small configuration tables; they are
read on the driver to plan runs. The data each run touches is read and
processed on executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.functions.text import md5_hex
from pairsmith.operators import prompts
from pairsmith.operators.backends import BackendSpec
from pairsmith.plans import batches, outputs, runs
from pairsmith.plans.spec import FILE_FORMATS, RunSpec, validate_specs
from pairsmith.plans.storage import scratch_path
from pairsmith.sources import bundles
from pairsmith.sources.tables import read_table

SPECS = "run_specs"
TEMPLATES = "prompt_templates"
RUN_TEMPLATE = "Generate a response for: {text}"


def validate_run_specs(spark: SparkSession, root: str) -> DataFrame:
    """Every spec's faults, found before any job of a run starts."""
    columns = read_table(spark, root, "source_rows").columns
    return validate_specs(read_table(spark, root, SPECS), read_table(spark, root, TEMPLATES), columns)


def load_specs(spark: SparkSession, root: str) -> dict[int, RunSpec]:
    """Every run spec with its template text, keyed by run_id."""
    template_rows = read_table(spark, root, TEMPLATES).select("template_id", "template").collect()
    by_id = {r.template_id: r.template for r in template_rows}
    specs = {}
    for row in read_table(spark, root, SPECS).collect():
        d = row.asDict()
        template = by_id.get(d.get("template_id")) if d.get("template_id") is not None else None
        specs[d["run_id"]] = RunSpec.from_row(d, template)
    return specs


def first_valid(spark: SparkSession, root: str, wanted) -> RunSpec:
    """The valid spec with the smallest run_id among those ``wanted`` whose split
    or listed files are there."""
    valid = {r.run_id for r in validate_run_specs(spark, root).where(F.size("errors") == 0).collect()}
    specs = load_specs(spark, root)
    for run_id in sorted(valid):
        if wanted(specs[run_id]) and runs.has_source(spark, specs[run_id], root):
            return specs[run_id]
    raise ValueError("no valid run spec of the requested kind has its source here")


def _run(spark: SparkSession, root: str, spec: RunSpec, **kwargs) -> DataFrame:
    saved, _ = runs.run(spark, spec, root, scratch_path(spark, "runs"), **kwargs)
    return saved


def generate_dataset(spark: SparkSession, root: str, run_id: int | None = None, dry_run: bool = True) -> DataFrame:
    """Whole run of a hub spec with a local model (dry run by default):
    cap, sample, dedup, prompt, generate, save; returns the saved rows."""
    if run_id is None:
        spec = first_valid(spark, root, lambda s: s.dataset_type == "huggingface" and not s.is_http)
    else:
        spec = load_specs(spark, root)[run_id]
    return _run(spark, root, spec, dry_run=dry_run)


def generate_dataset_http(spark: SparkSession, root: str, run_id: int | None = None, transport=None) -> DataFrame:
    """Whole run of a hub spec whose responses come from the completion
    service; without a transport, the stand-in service answers."""
    from pairsmith.operators.http import StandInTransport

    if run_id is None:
        spec = first_valid(spark, root, lambda s: s.dataset_type == "huggingface" and s.is_http)
    else:
        spec = load_specs(spark, root)[run_id]
    return _run(spark, root, spec, transport=transport or StandInTransport())


def generate_dataset_bundle(spark: SparkSession, root: str, run_id: int | None = None,
                            dry_run: bool = True) -> DataFrame:
    """Whole run of a bundle spec: its listed CSV files stacked by name,
    then cap, sample, dedup, prompt, generate and save."""
    if run_id is None:
        spec = first_valid(spark, root, lambda s: s.dataset_type == "kaggle" and not s.is_http)
    else:
        spec = load_specs(spark, root)[run_id]
    saved = _run(spark, root, spec, dry_run=dry_run)
    return saved.select("id", "text", "label", "source", "file_name", "record_no", "generated_response", "prompt")


def run_stage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, capped, sampled, deduplicated, prompted and saved for
    every hub spec with a dataset name, from one pass over the snapshot."""
    specs = [s for s in load_specs(spark, root).values() if s.dataset_type == "huggingface" and s.dataset_name]
    counts = batches.stage_counts(spark, specs, root)
    n = {"prompted": "deduplicated", "saved": "deduplicated"}
    stages = F.array(*[F.struct(F.lit(name).alias("stage"), F.col(n.get(name, name)).alias("n_rows")) for name in runs.STAGES])
    return counts.select("run_id", F.inline(stages))


def valid_specs(spark: SparkSession, root: str, dataset_type: str) -> list[RunSpec]:
    """The specs of a type in which :func:`validate_run_specs` finds no fault."""
    columns = read_table(spark, root, "source_rows").columns
    return [s for s in load_specs(spark, root).values() if s.dataset_type == dataset_type and not s.faults(columns)]


def stage_counts_all_runs(spark: SparkSession, root: str) -> DataFrame:
    """Rows loaded, capped, sampled and deduplicated of every valid hub run."""
    return batches.stage_counts(spark, valid_specs(spark, root, "huggingface"), root)


def run_submitted_specs(spark: SparkSession, root: str, output_root: str | None = None, backend: BackendSpec | None = None,
                        failures: str | None = None) -> DataFrame:
    """Run all specs in the order of their submission and return the records that
    their outputs hold in the end.

    Failed runs are written with their reasons to the table ``failures`` (a fresh
    one under the shared folder by default). ``backend`` answers for all models;
    by default a stand-in does, whose response is a digest of the prompt.
    """
    columns = read_table(spark, root, "source_rows").columns
    order = read_table(spark, root, SPECS).select("run_id", "submitted_at").collect()
    specs = load_specs(spark, root)
    submitted = [specs[r.run_id] for r in sorted(order, key=lambda r: (r.submitted_at, r.run_id))]
    batch = batches.run_batch(spark, [(s, sorted(s.faults(columns))) for s in submitted], root,
                              output_root or scratch_path(spark, "runs"), backend or BackendSpec("digest", {}))
    reasons = spark.createDataFrame(sorted(batch.failed.items()), "run_id long, reason string")
    reasons.write.mode("overwrite").parquet(failures or scratch_path(spark, "failed-runs"))
    return batches.saved_records(spark, batch)


def source_dispatch(spark: SparkSession, root: str, files_root: str | None = None) -> DataFrame:
    """Each spec resolved to its source's row count, or to the error its
    source gives: unknown_type, unknown_format, no_files or not_found.

    Counts come from one aggregation per source kind over the whole table,
    joined to the specs: split sizes for hub specs, record counts of the
    listed files for bundle specs. Local paths are looked up under
    ``files_root`` (the tables folder by default); each file found is read
    in its spec's format and counted.
    """
    specs = read_table(spark, root, SPECS)
    snapshot = read_table(spark, root, "source_rows")
    split_rows = snapshot.groupBy("dataset", "subset", "split").agg(F.count(F.lit(1)).alias("n"))
    hub = specs.where(F.col("dataset_type") == "huggingface").alias("s").join(
        split_rows.alias("c"),
        (F.col("s.dataset_name") == F.col("c.dataset"))
        & F.col("s.subset").eqNullSafe(F.col("c.subset"))
        & (F.coalesce(F.col("s.split"), F.lit("train")) == F.col("c.split")),
        "left",
    ).groupBy(F.col("s.run_id").alias("run_id")).agg(F.coalesce(F.sum("c.n"), F.lit(0)).alias("hub_rows"))
    listed = specs.where(F.col("dataset_type") == "kaggle").select(
        "run_id", "bundle", F.explode_outer("bundle_files").alias("file_name")
    )
    lines = bundles.lines_of_files(read_table(spark, root, "bundle_lines"), listed)
    records = bundles.csv_rows(lines).groupBy("bundle", "file_name").agg(F.count(F.lit(1)).alias("n"))
    kaggle = listed.join(records, ["bundle", "file_name"], "left").groupBy("run_id").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("bundle_rows")
    )
    from pairsmith.sources import files

    local = specs.where(F.col("dataset_type") == "local").select("run_id", "path", "file_format").collect()
    base = files_root or root
    present, local_rows = [], []
    for spec_row in local:
        p = spec_row.path
        full = p if p and p.startswith("/") else f"{base}/{p}"
        if not p or not outputs.exists(spark, full):
            continue
        present.append(p)
        fmt = (spec_row.file_format or "csv").lower()
        if fmt in files.FORMATS:
            local_rows.append((spec_row.run_id, files.read_local(spark, full, fmt).count()))
    local_counts = spark.createDataFrame(local_rows, "run_id long, local_rows long")
    kind = F.col("dataset_type")
    error = (
        F.when(~kind.isin("huggingface", "kaggle", "local"), F.lit("unknown_type"))
        .when((kind == "local") & ~F.lower(F.coalesce("file_format", F.lit("csv"))).isin(*FILE_FORMATS),
              F.lit("unknown_format"))
        .when((kind == "kaggle") & (F.col("bundle_files").isNull() | (F.size("bundle_files") == 0)),
              F.lit("no_files"))
        .when((kind == "local") & ~F.coalesce(F.col("path").isin(*present) if present else F.lit(False),
                                              F.lit(False)), F.lit("not_found"))
    )
    n_rows = (F.when(kind == "huggingface", F.col("hub_rows")).when(kind == "kaggle", F.col("bundle_rows"))
              .when(kind == "local", F.col("local_rows")))
    return (
        specs.join(hub, "run_id", "left").join(kaggle, "run_id", "left").join(local_counts, "run_id", "left")
        .select("run_id", kind.alias("source"), error.alias("error"), n_rows.alias("n_rows"))
        .select("run_id", "source", F.when(F.col("error").isNull(), F.col("n_rows")).cast("long").alias("n_rows"),
                "error")
    )


def stand_in_output(spark: SparkSession, root: str) -> DataFrame:
    """A run output over the whole snapshot: every source column, the
    stand-in response ``'r-' + md5(prompt)`` and the prompt."""
    df = read_table(spark, root, "source_rows")
    prompt = prompts.prompt_column(df, RUN_TEMPLATE, "instruction")
    return prompts.attach_responses(df, F.concat(F.lit("r-"), md5_hex(prompt)), prompt)


def _round_trip(spark: SparkSession, root: str, fmt: str, as_text: bool = False) -> DataFrame:
    out_dir = scratch_path(spark, "outputs")
    path = outputs.save(stand_in_output(spark, root), out_dir, "experiment", fmt)
    return outputs.read(spark, path, fmt, as_text=as_text)


def sink_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """A run output saved as JSON lines and read back with its schema."""
    return _round_trip(spark, root, "jsonl")


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """A run output saved as CSV and read back with every column as text."""
    return _round_trip(spark, root, "csv", as_text=True)


def sink_parquet(spark: SparkSession, root: str) -> DataFrame:
    """A run output saved as Parquet and read back."""
    return _round_trip(spark, root, "parquet")


def sink_json_array(spark: SparkSession, root: str) -> DataFrame:
    """A run output saved as JSON array documents and read back."""
    return _round_trip(spark, root, "json")


def read_run_output(spark: SparkSession, output_dir: str, experiment_name: str, fmt: str | None = None) -> DataFrame:
    """An experiment's saved records, found by name: with ``fmt`` that
    format only, else jsonl, csv, parquet, json in turn; only completed
    writes count."""
    return outputs.open_output(spark, output_dir, experiment_name, fmt)


def export_enhancement_pairs(spark: SparkSession, output_dir: str, experiment_names: list[str],
                             upload_dir: str | None = None) -> DataFrame:
    """Finished run outputs as prompt/completion pairs for a downstream
    enhancement service, one upload folder per experiment.

    Only completed outputs are used. Each experiment's pairs are written to
    ``<upload_dir>/experiment_name=<name>/`` as JSON lines (part files, so
    no single task holds a whole experiment); the returned table is the
    pairs as written.
    """
    parts = []
    for name in experiment_names:
        saved = outputs.open_output(spark, output_dir, name)
        parts.append(saved.select(
            F.lit(name).alias("experiment_name"), F.col("prompt"), F.col("generated_response").alias("completion")
        ))
    if not parts:
        return spark.createDataFrame([], "experiment_name string, prompt string, completion string")
    pairs = parts[0]
    for part in parts[1:]:
        pairs = pairs.unionByName(part)
    upload_dir = upload_dir or scratch_path(spark, "uploads")
    pairs.write.mode("overwrite").partitionBy("experiment_name").option("ignoreNullFields", "false").json(upload_dir)
    return spark.read.schema("prompt string, completion string, experiment_name string").json(upload_dir).select(
        "experiment_name", "prompt", "completion"
    )


def read_json_arrays(spark: SparkSession, path: str, schema) -> DataFrame:
    """Records of JSON documents that each hold one array of records."""
    return outputs.read(spark, path, "json", schema=schema)


# Reference SQL (DuckDB dialect): every sink round trip but CSV returns the
# stand-in run output unchanged.
STAND_IN_OUTPUT_SQL = """
SELECT *,
       'r-' || md5('Generate a response for: ' || coalesce(instruction, 'None')) AS generated_response,
       'Generate a response for: ' || coalesce(instruction, 'None') AS prompt
FROM source_rows
"""
