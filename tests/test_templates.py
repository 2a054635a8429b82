import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pairsmith.functions import templates
from pairsmith.functions.text import render_text
from pairsmith.operators import prompts

# Templates covering every rendering path: literals, escapes, repeats, specs,
# conversions, indexing and no field at all.
TEMPLATES = [
    "{text}", "Say: {text}", "{{x}} {text}{text}", "no field", "{text:.5}", "{text:>3}", "{text:^9}",
    "{text:*<20}", "[{text:>60}]", "<{text:^30}>", "{text!r}", "{text!a}", "{text!s:>4}", "{text[0]}",
    "Question: {text}\nAnswer:", "Keep {{braces}} literal. Task: {text}", "{text:.0}", "{text:05}", "",
]

# Awkward texts made up for the test: empty, spaces, backslashes, quotes, CRLF, braces, emoji,
# combining marks, right-to-left and CJK characters.
TEXTS = ["", "  lead", "trail  ", "back\\slash", 'say "hi"', "it's", "a\r\nb", "{text}", "{0}", "😀 emoji",
         "é", "שלום", "漢字", "NA", "x" * 300, "​"]


@pytest.fixture(scope="module")
def texts_df(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")


@pytest.mark.parametrize("template", TEMPLATES)
def test_rendering_matches_python_format(spark, texts_df, template):
    got = {r.i: r.prompt for r in prompts.build_prompts(texts_df, template, "text").collect()}
    for i, text in enumerate(TEXTS):
        if template == "{text[0]}" and text == "":
            continue
        assert got[i] == template.format(text=text), (template, text)


@pytest.mark.parametrize("template", ["{other}", "{}", "{0}", "Broken {text", "Broken text}", "{text:{width}}"])
def test_bad_templates_fail_before_any_job(spark, texts_df, template):
    with pytest.raises(templates.TemplateError):
        prompts.build_prompts(texts_df, template, "text")


@settings(max_examples=40, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(max_size=40), min_size=1, max_size=20),
       st.sampled_from([t for t in TEMPLATES if t != "{text[0]}"]))
def test_rendering_property(spark, values, template):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    got = sorted((r.i, r.prompt) for r in prompts.build_prompts(df, template, "text").collect())
    assert got == [(i, template.format(text=v)) for i, v in enumerate(values)]


def test_null_and_typed_values_render_like_python(spark):
    df = spark.createDataFrame(
        [(1, None, 7, True, 1.5), (2, "a", None, False, float("nan")), (3, "b", -3, None, None)],
        "i int, s string, n long, b boolean, d double",
    )
    rows = df.select(
        "i", *[render_text(F.col(c), df.schema[c].dataType).alias(c) for c in ("s", "n", "b", "d")]
    ).collect()
    got = {r.i: (r.s, r.n, r.b, r.d) for r in rows}
    assert got[1] == ("None", "7", "True", "1.5")
    assert got[2] == ("a", "None", "False", "nan")
    assert got[3] == ("b", "-3", "None", "None")


def test_output_name_clash_in_case_is_rejected(spark):
    df = spark.createDataFrame([(1, "a", "x")], "i int, text string, Prompt string")
    with pytest.raises(ValueError, match="clashes"):
        prompts.build_prompts(df, "{text}", "text")


def test_same_named_column_is_replaced_in_place(spark):
    df = spark.createDataFrame([(1, "old", "a", "z")], "i int, prompt string, text string, generated_response string")
    out = prompts.attach_responses(df, F.lit("r"), F.lit("p"))
    assert out.columns == ["i", "prompt", "text", "generated_response"]
    assert tuple(out.first()) == (1, "p", "a", "r")


def test_nested_field_is_rejected_when_rendering(spark, texts_df):
    with pytest.raises(templates.TemplateError, match="nests"):
        prompts.build_prompts(texts_df, "{text:{text}}", "text")
