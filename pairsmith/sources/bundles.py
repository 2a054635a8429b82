"""Uploaded dataset bundles, stored as their physical lines.

A bundle ``owner/slug`` is a set of files (``train.csv``, ``extra.csv``,
``records.jsonl``, ...); the line table holds one row per physical line
with ``(bundle, file_name, line_no, line)``. This module turns those lines
back into records without ever gathering a whole file in one place:

* **CSV.** A quote opens a field only at the field's start, so whether a
  line ends inside quotes depends on the line and on how it began. Both cases
  are worked out for every line, and for every chunk of consecutive lines. A
  small table of chunks then tells how each chunk really begins and how many
  records come before it. With it each chunk puts its lines together to records
  by itself, so a huge file spreads over many tasks and its text is shuffled once;
  the record text is split into fields by Python's ``csv`` module in an
  Arrow-batched UDF. Each file is read with its own header, so columns are
  matched by name, never by position. A carriage return just before a line
  break outside quotes is dropped; empty, ``NA`` and ``null`` fields are
  null. Records whose field count differs from the header go to
  quarantine; those with too many fields are never output.
* A quote left open at the end of a file would make the rest of the file
  one record; that record is quarantined (``unterminated_quote``) instead
  of being gathered into one task.
* **JSONL.** Each line is parsed on its own
  (:mod:`pairsmith.functions.objects`); a non-empty line that is not a JSON
  object is bad, and a file with any bad line contributes no records.
"""

from __future__ import annotations

import csv
import io

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairsmith.functions.objects import object_entries
from pairsmith.functions.shipping import ship_package

FILE = ["bundle", "file_name"]
# Column names a bundle CSV file may carry, in output order.
CSV_COLUMNS = ("id", "text", "label", "source")
JSONL_COLUMNS = ("text", "label", "source", "lang")
# Field values read as null in bundle CSV files.
CSV_NULLS = ("", "NA", "null")

# Consecutive lines of a CSV file that one task reads together.
CHUNK_LINES = 10_000

_IN_QUOTES = '[^"]*+(?:""[^"]*+)*+'
_FIELD = f'(?:"{_IN_QUOTES}"[^,]*+|(?!")[^,]*+)'
_LEFT_OPEN = f'(?:{_FIELD},)*+"{_IN_QUOTES}'
# Lines that end inside quotes, when they begin outside or inside of them.
OPENS = rf"^{_LEFT_OPEN}\z"
STAYS_OPEN = rf'^{_IN_QUOTES}(?:"[^,]*+,{_LEFT_OPEN})?+\z'


def csv_files(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").endswith(".csv"))


def lines_of_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    """The lines of the named ``files`` (bundle, file_name) only, so that no other
    file is parsed."""
    return lines.join(files.select(*FILE).distinct(), FILE, "left_semi")


def jsonl_files(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("file_name").endswith(".jsonl"))


def _strip_cr(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)


def _with_flips(rows: DataFrame, within: list[str], order: str) -> DataFrame:
    """Add ``__flips`` and ``__settled``, from which :func:`_open_after` tells
    whether a row ends inside quotes. ``opens`` and ``stays`` say so for a row that
    begins outside and inside of them."""
    window = Window.partitionBy(*within).orderBy(order)
    flips = rows.withColumn("__flips", F.sum((F.col("opens") & ~F.col("stays")).cast("long")).over(window))
    # A row that ends alike in both cases settles the state; later flips change it.
    settles = F.when(F.col("opens") == F.col("stays"), F.col("opens").cast("long") + F.col("__flips"))
    return flips.withColumn("__settled", F.last(settles, ignorenulls=True).over(window))


def _open_after(begins_open: Column) -> Column:
    return (F.coalesce("__settled", begins_open.cast("long")) + F.col("__flips")) % 2 == 1


def _line_facts(lines: DataFrame) -> DataFrame:
    return csv_files(lines).withColumns({
        "chunk": F.floor((F.col("line_no") - 1) / CHUNK_LINES).cast("long"),
        "opens": F.col("line").rlike(OPENS), "stays": F.col("line").rlike(STAYS_OPEN),
        "filled": (F.col("line_no") > 1) & ~F.col("line").isin("", "\r")})


def chunk_starts(lines: DataFrame) -> DataFrame:
    """How each chunk of a CSV file's lines begins and ends: whether inside
    quotes, the records begun before it, and those begun by its end.

    Every chunk is worked out for both ways to begin, from facts of a few bytes a
    line; the chunks of a file, few against its lines, then settle which one holds.
    """
    facts = _line_facts(lines).select(*FILE, "chunk", "line_no", "opens", "stays", "filled")
    states = _with_flips(facts, [*FILE, "chunk"], "line_no")
    window = Window.partitionBy(*FILE, "chunk").orderBy("line_no")
    for way in (False, True):
        after, starts = ("after_open", "starts_open") if way else ("after_closed", "starts_closed")
        states = states.withColumn(after, _open_after(F.lit(way)))
        states = states.withColumn(starts, F.col("filled") & ~F.lag(after, 1, way).over(window))
    chunks = states.groupBy(*FILE, "chunk").agg(
        F.max_by("after_closed", "line_no").alias("opens"), F.max_by("after_open", "line_no").alias("stays"),
        F.count_if("starts_closed").alias("starts_closed"), F.count_if("starts_open").alias("starts_open"))
    by_file = Window.partitionBy(*FILE)
    ends = _with_flips(chunks, FILE, "chunk").withColumn("ends_open", _open_after(F.lit(False)))
    begins = ends.withColumn("begins_open", F.lag("ends_open", 1, False).over(by_file.orderBy("chunk")))
    begun = begins.withColumn("begun", F.when(F.col("begins_open"), F.col("starts_open")).otherwise(F.col("starts_closed")))
    done = begun.withColumn("records_after", F.sum("begun").over(by_file.orderBy("chunk")))
    # A quote left open at the end of a file makes its last record run to the end.
    endless = F.when(F.max_by("ends_open", "chunk").over(by_file), F.max("records_after").over(by_file))
    return done.select(*FILE, "chunk", "begins_open", "ends_open", (F.col("records_after") - F.col("begun")).alias("records_before"),
                       "records_after", endless.alias("endless_record"))


def record_lines(lines: DataFrame) -> DataFrame:
    """Each CSV line with ``record_no`` (1-based among its file's data records;
    null for the header and for blank lines outside quotes) and ``clean``, the
    line without a trailing carriage return outside quotes.

    ``unterminated`` marks the lines of a record that never closes its quote, and
    ``crosses`` those of a record that other chunks hold a part of. The text is
    shuffled once, into chunks of consecutive lines.
    """
    joined = _line_facts(lines).join(chunk_starts(lines), [*FILE, "chunk"])
    window = Window.partitionBy(*FILE, "chunk").orderBy("line_no")
    states = _with_flips(joined, [*FILE, "chunk"], "line_no").withColumn("open_after", _open_after(F.col("begins_open")))
    states = states.withColumn("open_before", F.coalesce(F.lag("open_after").over(window), "begins_open"))
    number = F.col("records_before") + F.count_if(F.col("filled") & ~F.col("open_before")).over(window)
    in_record = F.col("filled") | (F.col("open_before") & (F.col("line_no") > 1))
    crosses = (F.col("begins_open") & (F.col("record_no") == F.col("records_before"))) | (F.col("ends_open") & (F.col("record_no") == F.col("records_after")))
    return states.withColumn("record_no", F.when(in_record, number)).select(
        *lines.columns, "chunk", "record_no", F.when(F.col("open_after"), F.col("line")).otherwise(_strip_cr(F.col("line"))).alias("clean"),
        F.coalesce(F.col("record_no") == F.col("endless_record"), F.lit(False)).alias("unterminated"), crosses.alias("crosses"))


def headers(lines: DataFrame) -> DataFrame:
    """(bundle, file_name, header, columns) from each CSV file's first line."""
    first = csv_files(lines).where(F.col("line_no") == 1)
    header = _strip_cr(F.col("line"))
    return first.select(*FILE, header.alias("header")).withColumn("columns", _split_fields(F.col("header"), False))


def _split(text: str | None, nulls: bool) -> list[str | None] | None:
    if text is None:
        return None
    rows = list(csv.reader(io.StringIO(text, newline="")))
    fields = rows[0] if rows else [""]
    if len(rows) > 1:
        # A stray line break outside quotes: keep the fields in one record.
        fields = [f for row in rows for f in row]
    if nulls:
        return [None if f in CSV_NULLS else f for f in fields]
    return fields


def _split_fields(text: Column, nulls: bool = True) -> Column:
    ship_package(SparkSession.active())
    @F.pandas_udf("array<string>")
    def split(values: pd.Series) -> pd.Series:
        return values.map(lambda v: _split(v, nulls))

    return split(text)


def csv_records(lines: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Every data record of every CSV file, with its fields and header.

    Columns: bundle, file_name, record_no, line_id and line_no of its first
    line, fields (array, null tokens as null), n_fields, columns (header
    names) and n_columns. Lines of a record are already together in their chunk;
    only the parts of records that cross into another chunk are shuffled again.
    """
    numbered = numbered if numbered is not None else record_lines(lines)
    assigned = numbered.where((F.col("record_no") > 0) & ~F.col("unterminated"))
    parts = F.collect_list(F.struct("line_no", "clean", "line_id"))
    held = assigned.groupBy(*FILE, "chunk", "record_no", "crosses").agg(parts.alias("parts"))
    whole = held.where(~F.col("crosses")).select(*FILE, "record_no", "parts")
    crossing = held.where("crosses").groupBy(*FILE, "record_no").agg(F.flatten(F.collect_list("parts")).alias("parts"))
    grouped = whole.unionByName(crossing).withColumn("parts", F.array_sort("parts"))
    records = grouped.select(
        *FILE, "record_no",
        F.col("parts")[0]["line_id"].alias("line_id"),
        F.col("parts")[0]["line_no"].alias("line_no"),
        F.array_join(F.transform("parts", lambda p: p["clean"]), "\n").alias("record"),
    )
    fields = records.withColumn("fields", _split_fields(F.col("record"))).drop("record")
    return fields.join(headers(lines).select(*FILE, "columns"), FILE).select(
        *FILE, "record_no", "line_id", "line_no", "fields",
        F.size("fields").alias("n_fields"), "columns", F.size("columns").alias("n_columns"),
    )


def _named(column: str) -> Column:
    pos = F.array_position(F.col("columns"), F.lit(column))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def csv_rows(lines: DataFrame) -> DataFrame:
    """Readable records of every CSV file, fields matched to the file's own
    header by name: bundle, file_name, record_no, id, text, label, source
    (all text; null where the header lacks the column). Records with more
    fields than the header are left out; missing trailing fields are null."""
    return rows_of_records(csv_records(lines))


def rows_of_records(records: DataFrame) -> DataFrame:
    """The readable rows of :func:`csv_records` output, columns by name."""
    readable = records.where(F.col("n_fields") <= F.col("n_columns"))
    return readable.select(*FILE, "record_no", *[_named(c).alias(c) for c in CSV_COLUMNS])


def bad_records(records: DataFrame) -> DataFrame:
    """Records of :func:`csv_records` output whose field count differs from
    their header, as quarantine items reported at their first line."""
    return records.where(F.col("n_fields") != F.col("n_columns")).select(
        "line_id", *FILE, "line_no", F.lit("field_count").alias("reason")
    )


def _json_line(lines: DataFrame) -> DataFrame:
    """Add ``__blank``, ``__record`` (the entries of a line that is a JSON object)
    and ``__object``."""
    parsed = lines.withColumn("__blank", F.trim(F.col("line"), F.lit(" \t\r\n")) == F.lit("")).withColumn("__record", object_entries(F.col("line")))
    return parsed.withColumn("__object", F.col("__record").isNotNull())


def distinct_objects(lines: DataFrame) -> DataFrame:
    """The distinct records of each bundle's JSON-lines files, compared as maps.

    ``record`` maps an object's keys to their values as text. Key order, spacing
    and escaping don't matter; lines that are no object are left out. line_id,
    file_name and line_no are those of the first line with the record, ``copies``
    is the number of its lines. Copies are merged before anything is shuffled.
    """
    found = _json_line(jsonl_files(lines)).where("__object")
    first = F.min(F.struct("file_name", "line_no", "line_id")).alias("first")
    merged = found.groupBy("bundle", "__record").agg(first, F.count("*").alias("copies"))
    return merged.select("first.line_id", "bundle", "first.file_name", "first.line_no", F.map_from_entries("__record").alias("record"), "copies")


def jsonl_rows(lines: DataFrame) -> DataFrame:
    """Records of the JSON-lines files whose every non-blank line is a JSON
    object: bundle, file_name, line_no and text, label, source, lang as text
    (numbers as their decimal text, absent or null keys as null)."""
    parsed = _json_line(jsonl_files(lines)).where(~F.col("__blank"))
    bad_files = parsed.where(~F.col("__object")).select(*FILE).distinct()
    good = parsed.join(bad_files, FILE, "left_anti")
    return good.select(
        *FILE, "line_no",
        *[F.try_element_at(F.map_from_entries("__record"), F.lit(c)).alias(c) for c in JSONL_COLUMNS],
    )


def rejected_jsonl_files(lines: DataFrame) -> DataFrame:
    """JSON-lines files with a bad line, and the first such line number."""
    parsed = _json_line(jsonl_files(lines)).where(~F.col("__blank") & ~F.col("__object"))
    return parsed.groupBy(*FILE).agg(F.min("line_no").alias("first_bad_line"))


def bad_items(lines: DataFrame) -> DataFrame:
    """Every line or record that cannot be read: line_id, bundle, file_name,
    line_no and reason (``bad_json`` for JSON lines that are not objects,
    ``field_count`` for CSV records whose field count differs from their
    header, reported at the record's first line)."""
    bad_json = (
        _json_line(jsonl_files(lines))
        .where(~F.col("__blank") & ~F.col("__object"))
        .select("line_id", *FILE, "line_no", F.lit("bad_json").alias("reason"))
    )
    numbered = record_lines(lines)
    return bad_json.unionByName(bad_records(csv_records(lines, numbered))).unionByName(unterminated_records(numbered))


def unterminated_records(numbered: DataFrame) -> DataFrame:
    """One quarantine item per file whose last record never closes its
    quote, at that record's first line."""
    return (
        numbered.where("unterminated")
        .groupBy(*FILE).agg(F.min(F.struct("line_no", "line_id")).alias("first"))
        .select(F.col("first.line_id").alias("line_id"), *FILE, F.col("first.line_no").alias("line_no"),
                F.lit("unterminated_quote").alias("reason"))
    )


def inventory(lines: DataFrame) -> DataFrame:
    """Per file: physical lines, readable records, bad items, header (CSV)
    and whether every line ends with a carriage return. CSV records and
    JSON lines are each parsed once; their counts come from one aggregation
    each."""
    physical = lines.groupBy(*FILE).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.min(F.col("line").endswith("\r")).alias("crlf"),
        F.min_by(F.when(F.col("file_name").endswith(".csv"), _strip_cr(F.col("line"))), F.col("line_no"))
        .alias("header"),
    )
    numbered = record_lines(lines)
    record_counts = csv_records(lines, numbered).groupBy(*FILE).agg(
        F.count(F.when(F.col("n_fields") == F.col("n_columns"), 1)).alias("n_records"),
        F.count(F.when(F.col("n_fields") != F.col("n_columns"), 1)).alias("n_bad"),
    )
    open_ends = unterminated_records(numbered).select(*FILE, F.lit(0).cast("long").alias("n_records"),
                                                      F.lit(1).cast("long").alias("n_bad"))
    csv_counts = record_counts.unionByName(open_ends).groupBy(*FILE).agg(
        F.sum("n_records").alias("n_records"), F.sum("n_bad").alias("n_bad"))
    json_counts = (
        _json_line(jsonl_files(lines))
        .groupBy(*FILE)
        .agg(
            F.count(F.when(F.col("__object"), 1)).alias("n_records"),
            F.count(F.when(~F.col("__blank") & ~F.col("__object"), 1)).alias("n_bad"),
        )
    )
    counts = csv_counts.unionByName(json_counts)
    return physical.join(counts, FILE, "left").select(
        *FILE, "n_lines",
        F.coalesce("n_records", F.lit(0)).cast("long").alias("n_records"),
        F.coalesce("n_bad", F.lit(0)).cast("long").alias("n_bad"),
        "header", "crlf",
    )
