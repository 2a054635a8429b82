"""Block or allow URLs by written rules, and elsewhere by boosted trees.

Rules name a host and the start of a path; the longest fitting rule decides.
For all other URLs, gradient-boosted trees decide by how the URL looks: its
lengths, depth, digits, entropy and parameters, and what is known of its
registered domain. The trees learn from labelled URLs. Spark's DataFrame
expressions and its own tree learner do all of the work.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words of hosts that sell or track rather than inform: the weak labels when no list of labelled URLs is at hand.
SPAM_WORDS = ("ads", "bet", "bets", "casino", "cheap", "free", "pills", "poker", "porn", "track", "viagra", "win", "xxx")

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_labels", "hyphens", "digit_share", "entropy", "parameters", "domain_urls", "domain_hosts", "domain_blocked")


#: Parts that hosts are dealt to. A host's domain is judged by the labels of the other parts only.
PARTS = 5


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) between ``://`` and the next ``/``, ``?`` or ``#``,
    and the path up to ``?`` or ``#``. Both are empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.char_length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def with_rule(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """``urls`` (url) with host, path, rule and rule_verdict (null: none fits)."""
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule, verdict = F.when(fits, r.host + r.path).otherwise(rule), F.when(fits, r.verdict).otherwise(verdict)
    return urls.withColumns({"host": host, "path": path}).withColumns({"rule": rule, "rule_verdict": verdict})


def weak_label(host: Column) -> Column:
    """1 if a word of the host is a spam word, else 0."""
    return F.arrays_overlap(F.split(host, "[^a-z]+"), F.array(*map(F.lit, SPAM_WORDS))).cast("int")


def _entropy(text: Column) -> Column:
    """Bits per character of the text's own character distribution."""
    n = F.char_length(text)
    shares = F.transform(F.array_distinct(F.split(text, "")), lambda c: (n - F.char_length(F.replace(text, c, F.lit("")))) / F.greatest(n, F.lit(1)))
    return F.aggregate(shares, F.lit(0.0), lambda total, p: total - F.when(p > 0, p * F.log2(p)).otherwise(0.0))


def _count(pattern: str, text: Column) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("double")


def features(urls: DataFrame, labelled: DataFrame) -> DataFrame:
    """``urls`` (url, host, path) with one column for each of ``FEATURES``.

    Statistics of a registered domain (the last two labels of a host) cover all
    of ``urls``; its blocked share comes from ``labelled`` (host, blocked) and is
    pulled towards a half while few of its URLs are labelled. A host's own labels
    don't count in its share, so the trees can't read a label off it.
    """
    part = F.pmod(F.xxhash64("host"), F.lit(PARTS))
    domain = F.substring_index("host", ".", -2)
    known = urls.groupBy(domain.alias("domain")).agg(F.log1p(F.count("*")).alias("domain_urls"), F.log1p(F.approx_count_distinct("host")).alias("domain_hosts"))
    others = [(F.sum(F.when(part != k, F.col("blocked")).otherwise(0)) + 5) / (F.count_if((part != k) & F.col("blocked").isNotNull()) + 10) for k in range(PARTS)]
    blocked = labelled.groupBy(domain.alias("domain")).agg(F.array(*others).alias("shares"))
    url = F.coalesce("url", F.lit(""))
    looks = urls.withColumns({
        "domain": domain,
        "url_length": F.char_length(url).cast("double"),
        "host_length": F.char_length("host").cast("double"),
        "path_length": F.char_length("path").cast("double"),
        "depth": _count("/[^/]", F.col("path")),
        "host_labels": _count("[^.]+", F.col("host")),
        "hyphens": _count("-", F.col("host")),
        "digit_share": _count("[0-9]", url) / F.greatest(F.char_length(url), F.lit(1)),
        "entropy": _entropy(F.col("host")),
        "parameters": _count("[?&][^=&#]+=", url),
    })
    joined = looks.join(known, "domain", "left").join(blocked, "domain", "left").withColumn("domain_blocked", F.get("shares", part.cast("int")))
    return joined.fillna({"domain_urls": 0.0, "domain_hosts": 0.0, "domain_blocked": 0.5}).drop("domain", "shares")


def train(examples: DataFrame, max_urls: int = 20_000) -> PipelineModel | None:
    """Fit the trees on ``examples`` (features, blocked, url): at most
    ``max_urls`` of them, drawn by hash. None unless both labels occur."""
    sample = examples.where("blocked is not null and url is not null").select("url", "blocked", *FEATURES).orderBy(F.xxhash64("url"), "url").limit(max_urls)
    if sample.select("blocked").distinct().count() < 2:
        return None
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="looks")
    trees = GBTClassifier(featuresCol="looks", labelCol="blocked", maxIter=10, maxDepth=4, seed=7).fit(gather.transform(sample))
    return PipelineModel([gather, trees])


def judge(urls: DataFrame, rules: list[Rule], labelled: DataFrame | None = None) -> DataFrame:
    """``urls`` with host, path, rule and verdict (``block`` or ``allow``).

    ``labelled`` (url, blocked 0 or 1) teaches the trees; without it, hosts with
    spam words are the examples to block. With examples of one kind only, and
    for a null or hostless URL, what no rule decides is allowed. Columns named
    like a result are replaced.
    """
    urls = with_rule(urls.drop("host", "path", "rule", "verdict"), rules)
    labelled = urls.select("url", "host", "path", weak_label(F.col("host")).alias("blocked")) if labelled is None else with_rule(labelled, []).select("url", "host", "path", "blocked")
    labelled = labelled.where("host <> ''")
    model = train(features(labelled, labelled))
    judged = features(urls, labelled)
    blocked = F.lit(False)
    if model is not None:
        judged = model.transform(judged)
        blocked = (F.col("prediction") == 1) & (F.col("host") != "")
    verdict = F.coalesce("rule_verdict", F.when(blocked, "block").otherwise("allow"))
    return judged.withColumn("verdict", verdict).select(*urls.drop("rule_verdict").columns, "verdict")
