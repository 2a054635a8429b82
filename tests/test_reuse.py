"""Responses are taken from where they were paid for, and nothing is sent twice."""

import json

import pytest

from pairsmith.operators.backends import BackendSpec
from pairsmith.plans import reuse, upserts

# The second one fails as soon as it is asked: its model folder doesn't exist.
ANSWERS, SILENT = BackendSpec("digest", {}), BackendSpec("vllm", {"model_name": "/no/such/model"})
ROWS = "row_id long, instruction string, dataset string, shard string, line_no long"


def revision(spark, texts):
    return spark.createDataFrame([(i, t, "d", "s", i) for i, t in enumerate(texts)], ROWS)


def responses(df):
    return {r.instruction: r.generated_response for r in df.collect()}


def test_refresh_sends_new_texts_only_and_survives_a_stop(spark, tmp_path):
    output = str(tmp_path / "output")
    old = reuse.texts_with_prompts(revision(spark, ["a", "b", None, "a"]), "{text}")
    reuse.save_output(old.selectExpr("*", "'old' AS generated_response"), output)
    new = revision(spark, ["A", "b", None, "b", "c "])
    with pytest.raises(Exception, match="vllm"):
        reuse.refresh_output(new, output, "{text}", SILENT)
    assert responses(spark.read.parquet(reuse.latest_version(spark, output))) == {"a": "old", "b": "old", None: "old"}
    got = responses(reuse.refresh_output(new, output, "{text}", ANSWERS))
    assert got.keys() == {"A", "b", None, "c "} and got["b"] == got[None] == "old" and got["A"].startswith("r-")
    # With nothing new, no model is loaded.
    assert responses(reuse.refresh_output(new, output, "{text}", SILENT)) == got


def test_logged_answers_count_for_equal_requests_only(spark, tmp_path):
    # Made-up log of requests and replies.
    def call(call_id, prompt, answer, received=None, status=200, **changed):
        request = {"temperature": 0.7, "prompt": prompt, "model": "m", "max_tokens": 512.0} | changed
        return call_id, 1, status, json.dumps(request), json.dumps({"choices": [{"text": answer}]}), received

    log = spark.createDataFrame([
        call(1, "a", "early", "2026-01-01"), call(2, "a", "late", "2026-01-02"), call(2, "a", "late", "2026-01-02"), call(3, "a", "undated"),
        call(4, "b", "failed", status=500), call(5, "b", "hot", temperature=1), call(6, "b", "more", top_p=1), call(7, "b", "text", max_tokens="512"),
        call(8, "c", ""), (9, 1, 200, "cut {", "cut {", None),
    ], "call_id long, attempt int, status int, request_body string, response_body string, received_at string")
    texts = reuse.texts_with_prompts(revision(spark, ["a", "b", "c", None, "None"]), "{text}")
    replies = str(tmp_path / "replies")
    got = reuse.answer_from_log(texts, log, replies, ANSWERS, "m")
    assert {r.instruction: r.call_id for r in got.collect()} == {"a": 2, "b": None, "c": 8, None: None, "None": None}
    found = responses(got)
    assert found["a"] == "late" and found["c"] == "" and found[None] == found["None"] and found["b"].startswith("r-")
    assert sorted(r.prompt for r in upserts.read(spark, replies).collect()) == ["None", "b"]
    assert responses(reuse.answer_from_log(texts, log, replies, SILENT, "m")) == found
