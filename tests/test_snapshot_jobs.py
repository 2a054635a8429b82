import pytest
from pyspark.sql import functions as F

from pairsmith.plans import snapshot_jobs as J
from tests.oracle import assert_same, connect

CASES = [
    (J.scan_parquet, J.SNAPSHOT_ROWS_SQL),
    (J.scan_dataset_split, J.SNAPSHOT_ROWS_SQL),
    (J.text_as_string, J.RENDERED_TEXT_SQL),
    (J.build_prompts, J.DEFAULT_PROMPTS_SQL),
    (J.attach_responses, J.ROWS_WITH_STAND_IN_RESPONSES_SQL),
    (J.dedup_by_column, J.FIRST_ROW_PER_TEXT_SQL),
    (J.dedup_rows, J.FIRST_ROW_PER_RECORD_SQL),
    (J.row_position, J.FILE_ORDER_POSITION_SQL),
    (J.stage_snapshot, J.STAGED_PLACES_SQL),
    (J.dedup_then_prompt, J.PROMPTS_OF_FIRST_ROWS_SQL),
    (J.split_sizes, J.SPLIT_SIZES_SQL),
    (J.null_text_report, J.PLACEHOLDER_TEXTS_SQL),
    (J.prompt_length_profile, J.PROMPT_LENGTHS_SQL),
    (J.duplicate_text_report, J.REPEATED_TEXTS_SQL),
    (J.dedup_ratio_by_dataset, J.KEPT_PER_DATASET_SQL),
    (J.top_repeated_texts, J.MOST_REPEATED_TEXTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, which):
    root = f"{data_dir}/{which}"
    assert_same(job(spark, root), connect(root), sql)


def test_sample_is_exact_and_repeatable(spark, root):
    a = J.sample_exact(spark, root, n=100, seed=7)
    b = J.sample_exact(spark, root, n=100, seed=7)
    ids_a = sorted(r.row_id for r in a.select("row_id").collect())
    assert len(ids_a) == 100 == len(set(ids_a))
    assert ids_a == sorted(r.row_id for r in b.select("row_id").collect())
    other = sorted(r.row_id for r in J.sample_exact(spark, root, n=100, seed=8).select("row_id").collect())
    assert other != ids_a


@pytest.mark.parametrize("n,expected", [(None, 1500), (0, 1500), (1, 1), (1500, 1500), (5000, 1500)])
def test_sample_bounds(spark, root, n, expected):
    assert J.sample_exact(spark, root, n=n).count() == expected


def test_negative_sample_is_an_error(spark, root):
    with pytest.raises(ValueError):
        J.sample_exact(spark, root, n=-1)


def test_cap_then_sample_counts(spark, root):
    assert J.cap_then_sample(spark, root, m=1000, n=100, seed=1234).count() == 100
    assert J.cap_then_sample(spark, root, m=50, n=100, seed=1234).count() == 50
    capped = {r.row_id for r in J.cap_source_rows(spark, root, n=1000).select("row_id").collect()}
    sampled = {r.row_id for r in J.cap_then_sample(spark, root, m=1000, n=100, seed=42).select("row_id").collect()}
    assert sampled <= capped


def test_sample_then_dedup_laws(spark, root):
    out = J.sample_then_dedup(spark, root, n=300, seed=5)
    drawn = J.sample_exact(spark, root, n=300, seed=5)
    kept = out.collect()
    texts = [r.instruction for r in kept]
    assert len(texts) == len(set(texts))
    assert {r.row_id for r in kept} <= {r.row_id for r in drawn.select("row_id").collect()}
    first = (
        drawn.groupBy("instruction")
        .agg(F.min(F.struct("dataset", "shard", "line_no", "row_id")).alias("f"))
        .select("f.row_id")
        .collect()
    )
    assert {r.row_id for r in kept} == {r.row_id for r in first}


def test_missing_text_column_fails_before_any_job(spark, root):
    with pytest.raises(ValueError, match="text_column names the column 'Instruction'"):
        J.text_as_string(spark, root, column="Instruction")


def test_template_check_flags_bad_templates(spark, root):
    got = {r.template_id: r for r in J.template_check(spark, root).collect()}
    assert got[500].valid and got[500].example == "abc"
    assert got[535].example == "Keep {braces} literal. Task: abc"
    assert not got[577].valid and got[577].example is None
    assert not got[584].valid and not got[591].valid and not got[598].valid and not got[654].valid
    assert got[633].valid and got[633].n_fields == 0 and got[633].example == ""
    assert got[528].n_fields == 2


def test_positions_do_not_depend_on_partitioning(spark, root):
    from pairsmith.operators.ordering import dense_position

    df = J.rows(spark, root).select("row_id", "dataset", "shard", "line_no")
    order = ["dataset", "shard", "line_no", "row_id"]
    a = {r.row_id: r.position for r in dense_position(df.coalesce(1), order, partitions=3).collect()}
    b = {r.row_id: r.position for r in dense_position(df.repartition(11), order, partitions=7).collect()}
    assert a == b and sorted(a.values()) == list(range(len(a)))


def test_dedup_laws(spark, odd_root):
    from pairsmith.operators import dedup

    df = J.rows(spark, odd_root)
    once = dedup.dedup_by_column(df, "instruction")
    twice = dedup.dedup_by_column(once, "instruction")
    ids_once = sorted(r.row_id for r in once.select("row_id").collect())
    assert ids_once == sorted(r.row_id for r in twice.select("row_id").collect())
    values = [r.instruction for r in once.select("instruction").collect()]
    assert len(values) == len(set(values)) == df.select("instruction").distinct().count()
