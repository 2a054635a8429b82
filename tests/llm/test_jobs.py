"""Whole-table jobs against plain Python over small made-up tables."""

import hashlib
import os
import re

import pytest

from pairsmith.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# All addresses and numbers here are made up for the test.
TEXTS = [
    None, "", " \n\t", "one", "Ünï cödé 😀 text", "x" * 3000,
    "mail a@b.example.com, c@d.example.com and host 10.0.0.1 or 10.0.0.2 999.1.1.1",
    "card 4539578763621486 call +49 (30) 555-7713 now a@b.example",
    "a@b.example.com " * 400,
    "the cat sat on the mat\nthe cat sat on the mat\n#tag & more | text",
    "a b c d e f g h i j " * 6,
    " ".join(f"word{k}" for k in range(40)),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    rows = [(k * 7 + 1, text, "en", f"s{k % 3}" if k % 4 else None, len(text or "")) for k, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    return str(folder)


def _texts():
    return {k * 7 + 1: text or "" for k, text in enumerate(TEXTS * 2)}


def _luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _personal_data(text):
    patterns = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m, d: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m, d: all(int(p) < 256 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m, d: 14 <= len(d) <= 19 and _luhn(d)),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m, d: 10 <= len(d) <= 15),
    ]
    found = []
    for kind, (name, pattern, good) in enumerate(patterns):
        for m in re.finditer(pattern, text):
            if good(m[0], re.sub("[^0-9]", "", m[0])):
                found.append((m.start(), kind, m.end(), name))
    return [(name, start, end) for start, _, end, name in sorted(found)]


def test_personal_data_counts_and_digest(spark, tables):
    for r in jobs.document_personal_data(spark, tables).collect():
        found = _personal_data(_texts()[r.doc_id])
        counts = [sum(f[0] == name for f in found) for name in ("email", "ip", "card", "phone")]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == counts
        listed = [f"{name}:{start}:{end}" for name, start, end in found]
        assert r.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(r.spans.split(","))


def test_quality_counts(spark, tables):
    for r in jobs.document_quality(spark, tables).collect():
        text = _texts()[r.doc_id]
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.n_repeat_words == len(repeated)
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
