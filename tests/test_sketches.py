import pytest

from pairsmith.plans import snapshot_jobs as J
from tests.oracle import connect


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_distinct_estimate_within_five_percent(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    exact = dict(
        connect(root).sql(
            "SELECT dataset, count(DISTINCT instruction) + max(CASE WHEN instruction IS NULL THEN 1 ELSE 0 END) "
            "FROM source_rows GROUP BY dataset"
        ).fetchall()
    )
    for row in J.approx_distinct_texts(spark, root).collect():
        assert abs(row.est_texts - exact[row.dataset]) <= 0.05 * exact[row.dataset]


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_length_quantiles_within_rank_error(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    lists = dict(
        connect(root).sql(
            "SELECT dataset, list_sort(list(coalesce(length(instruction), 0) + coalesce(length(input), 0))) "
            "FROM source_rows GROUP BY dataset"
        ).fetchall()
    )
    for row in J.approx_text_length_quantiles(spark, root).collect():
        v = lists[row.dataset]
        assert row.n == len(v) and row.max_len == v[-1]
        for q, p in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i for i, x in enumerate(v) if x == p]
            assert ranks and min(abs(r + 1 - q * len(v)) for r in ranks) <= 0.01 * len(v) + 1


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_heavy_texts_bounds(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    con = connect(root)
    n = con.sql("SELECT count(*) FROM source_rows").fetchall()[0][0]
    counts = dict(
        con.sql("SELECT instruction, count(*) FROM source_rows WHERE instruction IS NOT NULL GROUP BY 1").fetchall()
    )
    got = {r.instruction: r.est_rows for r in J.approx_heavy_texts(spark, root).collect()}
    for text, c in counts.items():
        if c >= 0.01 * n:
            assert text in got
    for text, est in got.items():
        assert counts[text] >= 0.005 * n
        assert abs(est - counts[text]) <= 0.005 * n
