"""Bundle readers checked against a direct, whole-file parse in Python."""

import csv
import io
import json
import random
from collections import defaultdict

import pytest

from pairsmith.plans import bundle_jobs as B
from pairsmith.sources import bundles
from tests.oracle import connect

NULLS = {"", "NA", "null"}


def files_of(root):
    rows = connect(root).sql(
        "SELECT bundle, file_name, line_no, line_id, line FROM bundle_lines ORDER BY bundle, file_name, line_no"
    ).fetchall()
    files = defaultdict(list)
    for bundle, name, line_no, line_id, line in rows:
        files[(bundle, name)].append((line_no, line_id, line))
    return files


def parse_csv_file(text):
    """Records of a CSV text as (first line number, fields), by Python's csv."""
    reader, records, start = csv.reader(io.StringIO(text, newline="")), [], 1
    for fields in reader:
        records.append((start, fields or [""]))
        start = reader.line_num + 1
    return records


def csv_lines(spark, text):
    lines = text.split("\n")
    return spark.createDataFrame([(n, "o/b", "train.csv", n, line) for n, line in enumerate(lines, 1)],
                                 "line_id long, bundle string, file_name string, line_no long, line string")


def test_quotes_inside_fields_cost_no_record(spark):
    text = 'text,label\n5" pipe,1\nb,0\nc,1\n"d, d",0\n"two\nlines ""x""\n",1\n6" "y",0\n"z"" ,",1\n"q"r"s,0\ne,1'
    rows = bundles.csv_rows(csv_lines(spark, text)).orderBy("record_no").collect()
    assert [[r.text, r.label] for r in rows] == [fields for _, fields in parse_csv_file(text)[1:]]


@pytest.mark.parametrize("chunk_lines", [1, 3, 10_000])
def test_random_quotes_match_the_csv_module(spark, monkeypatch, chunk_lines):
    monkeypatch.setattr(bundles, "CHUNK_LINES", chunk_lines)
    rng = random.Random(11)
    for _ in range(6):
        text = "text,label\n" + "".join(rng.choices('ab,"\n', weights=(6, 4, 3, 2, 3), k=150)) + 'x"\nlast,1'
        expected = [fields for _, fields in parse_csv_file(text)[1:] if fields != [""]]
        records = bundles.csv_records(csv_lines(spark, text)).orderBy("record_no").collect()
        got = [[f or "" for f in r.fields] for r in records]
        assert got == expected[:len(got)] and len(got) >= len(expected) - 1


def expected_csv(root):
    good, bad = {}, set()
    for (bundle, name), lines in files_of(root).items():
        if not name.endswith(".csv"):
            continue
        ids = {no: line_id for no, line_id, _ in lines}
        records = parse_csv_file("\n".join(line for _, _, line in lines))
        header = records[0][1]
        data = [(s, f) for s, f in records[1:] if f != [""]]
        for n, (start, fields) in enumerate(data, start=1):
            if len(fields) != len(header):
                bad.add((ids[start], bundle, name, start, "field_count"))
            if len(fields) > len(header):
                continue
            values = dict(zip(header, [None if f in NULLS else f for f in fields]))
            good[(bundle, name, n)] = tuple(values.get(c) for c in ("id", "text", "label", "source"))
    return good, bad


def expected_jsonl(root):
    good, bad = {}, set()
    for (bundle, name), lines in files_of(root).items():
        if not name.endswith(".jsonl"):
            continue
        rows, broken = {}, False
        for no, line_id, line in lines:
            body = line.strip(" \t\r\n")
            if not body:
                continue
            try:
                value = json.loads(body)
            except ValueError:
                value = None
            if not isinstance(value, dict):
                broken = True
                bad.add((line_id, bundle, name, no, "bad_json"))
                continue
            rows[(bundle, name, no)] = tuple(
                None if value.get(c) is None else (value[c] if isinstance(value[c], str) else json.dumps(value[c]))
                for c in ("text", "label", "source", "lang")
            )
        if not broken:
            good.update(rows)
    return good, bad


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_scan_csv_matches_whole_file_parse(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    want, _ = expected_csv(root)
    got = {(r.bundle, r.file_name, r.record_no): (r.id, r.text, r.label, r.source)
           for r in B.scan_csv(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_scan_jsonl_matches_line_parse(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    want, _ = expected_jsonl(root)
    got = {(r.bundle, r.file_name, r.line_no): (r.text, r.label, r.source, r.lang)
           for r in B.scan_jsonl(spark, root).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_quarantine_lists_every_bad_item(spark, data_dir, which):
    root = f"{data_dir}/{which}"
    want = expected_csv(root)[1] | expected_jsonl(root)[1]
    got = {tuple(r) for r in B.quarantine_bad_lines(spark, root).collect()}
    assert got == want


def test_inventory_counts(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    files = files_of(root)
    good_csv, _ = expected_csv(root)
    bad = expected_csv(root)[1] | expected_jsonl(root)[1]
    for r in B.bundle_file_inventory(spark, root).collect():
        lines = files[(r.bundle, r.file_name)]
        assert r.n_lines == len(lines)
        assert r.crlf == all(line.endswith("\r") for _, _, line in lines)
        assert r.n_bad == sum(1 for b in bad if b[1:3] == (r.bundle, r.file_name))
        if r.file_name.endswith(".csv"):
            assert r.header == lines[0][2].rstrip("\r")


def test_union_cap_draws_exactly_m(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    capped = B.bundle_union_cap(spark, root, m=1000)
    keys = [tuple(r) for r in capped.select("bundle", "file_name", "record_no").collect()]
    assert len(keys) == 1000 == len(set(keys))
    again = [tuple(r) for r in B.bundle_union_cap(spark, root, m=1000).select("bundle", "file_name", "record_no").collect()]
    assert sorted(keys) == sorted(again)


def test_scan_file_bundle_follows_each_header(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    want, _ = expected_csv(root)
    specs = connect(root).sql(
        "SELECT run_id, bundle, bundle_files FROM run_specs "
        "WHERE dataset_type = 'kaggle' AND bundle IS NOT NULL AND len(bundle_files) > 0"
    ).fetchall()
    expected = set()
    for run_id, bundle, names in specs:
        for name in names:
            for (b, f, n), values in want.items():
                if b == bundle and f == name:
                    expected.add((run_id, f, n) + values)
    got = {tuple(r) for r in B.scan_file_bundle(spark, root).collect()}
    assert got == expected


def test_unterminated_quote_is_quarantined_not_gathered(spark):
    from pairsmith.sources import bundles

    # Made-up bundle file for the test: its third record opens a quote that never closes.
    text = ["text,label", "a,1", '"b\nstill b",0', '"never closed,1', "tail line", "more tail"]
    lines = [(i + 1, "own/b", "f.csv", i + 1, line) for i, line in enumerate("\n".join(text).split("\n"))]
    df = spark.createDataFrame(lines, "line_id long, bundle string, file_name string, line_no long, line string")
    rows = {r.record_no: (r.text, r.label) for r in bundles.csv_rows(df).collect()}
    assert rows == {1: ("a", "1"), 2: ("b\nstill b", "0")}
    bad = [tuple(r) for r in bundles.bad_items(df).collect()]
    assert bad == [(5, "own/b", "f.csv", 5, "unterminated_quote")]
