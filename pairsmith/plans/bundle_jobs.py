"""Named jobs over uploaded bundles (the ``bundle_lines`` table) and the
bundle run specs that name their files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsmith.operators import sampling
from pairsmith.plans.storage import save_and_reload, scratch_path
from pairsmith.sources import bundles
from pairsmith.sources.tables import read_table

LINES = "bundle_lines"
RECORD_KEY = ("bundle", "file_name", "record_no")
SOURCE_CAP = 1000
SEED = 42


def lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, LINES)


def scan_csv(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every readable record of every bundle CSV file, columns by name.

    Records with a wrong field count are written to the ``quarantine``
    table (a fresh one under the shared folder by default) as they are
    found; the readable ones are returned.
    """
    records = save_and_reload(bundles.csv_records(lines(spark, root)), "csv-records")
    bundles.bad_records(records).write.mode("append").parquet(quarantine or scratch_path(spark, "quarantine"))
    return bundles.rows_of_records(records)


def scan_jsonl(spark: SparkSession, root: str) -> DataFrame:
    """Every record of the bundle JSON-lines files without corrupt lines."""
    return bundles.jsonl_rows(lines(spark, root))


def dedup_uploaded_objects(spark: SparkSession, root: str) -> DataFrame:
    """Each bundle's distinct JSON-lines records, whatever the order of their
    keys, with the first line and the number of copies."""
    return bundles.distinct_objects(lines(spark, root))


def rejected_jsonl_files(spark: SparkSession, root: str) -> DataFrame:
    """JSON-lines files rejected for a corrupt line, with the first one."""
    return bundles.rejected_jsonl_files(lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Every unreadable line or record, with the reason, written to the
    ``quarantine`` table (a fresh one under the shared folder by default)
    and read back from it."""
    path = quarantine or scratch_path(spark, "quarantine")
    bad = bundles.bad_items(lines(spark, root))
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path)


def bundle_file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Lines, readable records, bad items and header of each bundle file."""
    return bundles.inventory(lines(spark, root))


def stacked_by_name(spark: SparkSession, root: str) -> DataFrame:
    """All CSV files of each bundle stacked on column name, ``id`` as an
    integer (every id in these bundles is one; others become null)."""
    rows = bundles.csv_rows(lines(spark, root))
    return rows.select(*RECORD_KEY, F.col("id").try_cast("long").alias("id"), "text", "label", "source")


def union_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Per bundle, its CSV files stacked by column name."""
    return stacked_by_name(spark, root)


def bundle_union_cap(spark: SparkSession, root: str, m: int | None = SOURCE_CAP) -> DataFrame:
    """All bundles' CSV records stacked, then exactly ``m`` drawn with seed 42.

    The stacked records are saved once: the exact sample reads its input
    more than once (bucket counts, then the cut).
    """
    stacked = save_and_reload(stacked_by_name(spark, root), "bundle-records")
    return sampling.sample_exact(stacked, m, seed=SEED, key=RECORD_KEY)


def listed_files(specs: DataFrame) -> DataFrame:
    """(run_id, bundle, list position, file_name) of each bundle spec's
    listed files, for specs of type ``kaggle`` with a bundle and files."""
    kaggle = specs.where(
        (F.col("dataset_type") == "kaggle") & F.col("bundle").isNotNull() & (F.size("bundle_files") > 0)
    )
    return kaggle.select("run_id", "bundle", F.posexplode("bundle_files").alias("position", "file_name"))


def missing_listed_files(spark: SparkSession, root: str) -> DataFrame:
    """Listed files absent from their bundle: run_id, bundle, file_name."""
    listed = listed_files(read_table(spark, root, "run_specs"))
    present = lines(spark, root).select("bundle", "file_name").distinct()
    return listed.join(present, ["bundle", "file_name"], "left_anti").select("run_id", "bundle", "file_name")


def scan_file_bundle(spark: SparkSession, root: str) -> DataFrame:
    """For each bundle spec, its listed CSV files' records in list order,
    stacked by column name. A run listing an absent file contributes no rows
    (see :func:`missing_listed_files`)."""
    listed = listed_files(read_table(spark, root, "run_specs"))
    rows = bundles.csv_rows(bundles.lines_of_files(lines(spark, root), listed))
    broken = missing_listed_files(spark, root).select("run_id").distinct()
    ok = listed.join(broken, "run_id", "left_anti")
    return ok.join(rows, ["bundle", "file_name"]).select(
        "run_id", "file_name", "record_no", "id", "text", "label", "source"
    )
