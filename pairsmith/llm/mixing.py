"""Mix sources to target weights by a low-discrepancy schedule of equal blocks.

A source's shuffled documents form one line of words, cut into blocks of equal
length. The mix is a row of slots, each of which takes one block. The van der
Corput sequence visits the numbers below the count of slots; the running totals
of the sources' slot counts tell which source each number belongs to. So every
stretch of the mix holds the sources in nearly the target shares. The k-th slot
of a source takes the k-th block of its line, which starts again once it is used
up, and the last slot ends at the exact word of the target.

Everything runs as DataFrame expressions. Texts are read once, to count words;
positions within a source are running totals over chunks of its documents, so
one large source spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairsmith.operators.ordering import dense_position, running_total
from pairsmith.plans.storage import save_and_reload

WORD = r"[^\x20\x09-\x0D]++"
BLOCK_WORDS = 4096
CHUNK_ROWS = 50_000
LOT = 1 << 16


@dataclass(frozen=True)
class Mix:
    """``sources``: source, source_no, source_size, target (words to take);
    ``placed``: documents with ``start``, their first word on the line of their
    source; ``slots``: position (order in the mix), source_no, block, and the
    words ``slot_start`` to ``slot_end`` of the line that the slot takes."""

    sources: DataFrame
    placed: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """The mix itself: for each slot (``position``) the documents in it, from
        ``first_word`` to ``end_word`` (exclusive)."""
        held = _by_block(self.placed).join(self.slots, ["source_no", "block"])
        first, end = F.greatest("start", "slot_start"), F.least(F.col("start") + F.col("size"), "slot_end")
        return held.where(first < end).select("position", "doc_id", "source_no", "start", (first - F.col("start")).alias("first_word"), (end - F.col("start")).alias("end_word"))

    def taken(self) -> DataFrame:
        """Each document row with ``taken``: how many words the mix takes from
        it, repeats counted."""
        words = self.pieces().groupBy("source_no", "start").agg(F.sum(F.col("end_word") - F.col("first_word")).alias("words"))
        # A document without words starts where the next one does.
        found = self.placed.join(words, ["source_no", "start"], "left")
        return found.withColumn("taken", F.when(F.col("size") > 0, F.coalesce("words", F.lit(0))).otherwise(F.lit(0)).cast("long")).drop("words")


def with_targets(sources: DataFrame, weight: Column, limit: int) -> DataFrame:
    """``sources`` (source_size) with ``target``: shares of all words by weight,
    where no source gives more than ``limit`` times its size.

    What sources at their limit leave over goes to the others by weight. The
    common level rises until no further source reaches its limit.
    """
    weighed = sources.withColumn("weight", weight.cast("double"))
    total, level, capped = weighed.agg(F.sum("source_size")).first()[0] or 0, 0.0, -1
    full = limit * F.col("source_size") <= F.col("weight") * F.lit(level)
    while total:
        held = weighed.agg(F.count(F.when(full, 1)).alias("capped"), F.coalesce(F.sum(F.when(full, F.col("source_size"))), F.lit(0)).alias("size"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if held.capped == capped or not held.weight:
            break
        capped, level = held.capped, (total - limit * held["size"]) / held.weight
        full = limit * F.col("source_size") <= F.col("weight") * F.lit(level)
    return weighed.withColumn("target", F.least(limit * F.col("source_size"), F.col("weight") * F.lit(level)).cast("double"))


def _block_of(word: Column) -> Column:
    """The block of a source's line that holds a word. The first ``longer``
    blocks have ``block_size`` words and one more, the others ``block_size``."""
    border = F.col("longer") * (F.col("block_size") + 1)
    early, late = word / (F.col("block_size") + 1), F.col("longer") + (word - border) / F.col("block_size")
    return F.floor(F.when(word < border, early).otherwise(late)).cast("long")


def _block_start(block: Column) -> Column:
    return block * F.col("block_size") + F.least(block, F.col("longer"))


def _with_blocks(sources: DataFrame, block_words: int) -> DataFrame:
    """Cut each source's line into blocks and count the slots that its target fills."""
    size = F.col("source_size")
    cut = sources.withColumn("whole_target", F.round("target").cast("long")).withColumn("blocks", F.greatest(F.lit(1), F.ceil(size / block_words)).cast("long"))
    cut = cut.withColumns({"block_size": F.greatest(F.lit(1), F.floor(size / F.col("blocks"))).cast("long"), "longer": size % F.col("blocks")})
    rest = F.col("whole_target") % size
    last = F.floor(F.col("whole_target") / size).cast("long") * F.col("blocks") + _block_of(rest)
    partly = (rest > _block_start(_block_of(rest))).cast("long")
    return cut.withColumn("slots", F.when(size > 0, last + partly).otherwise(0).cast("long"))


def _placed(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Shuffle each source's documents by hash and set ``start``, the words of
    its line before each. A source is summed up in chunks of its documents."""
    known = sources.select(F.col("source").alias("known_source"), "source_no", "source_size", "target", "blocks", "block_size", "longer", F.ceil(F.col("documents") / CHUNK_ROWS).cast("long").alias("chunks"))
    rows = sizes.join(known, F.col("source").eqNullSafe(F.col("known_source"))).drop("known_source")
    rows = rows.withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id"), 1))
    rows = rows.withColumn("chunk", F.shiftright(F.shiftright("draw", 31) * F.col("chunks"), 32))
    chunk = Window.partitionBy("source_no", "chunk")
    earlier = chunk.orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"within": F.sum("size").over(earlier) - F.col("size"), "chunk_size": F.sum("size").over(chunk)})
    rows = save_and_reload(rows, "mixed-documents")
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("source_no", "chunk").agg(F.first("chunk_size").alias("words"))
    chunks = chunks.select("source_no", "chunk", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    return rows.join(chunks, ["source_no", "chunk"]).withColumn("start", F.col("before") + F.col("within")).drop("draw", "chunk", "chunks", "within", "chunk_size", "before")


def _by_block(placed: DataFrame) -> DataFrame:
    """A row for each block that a document with words reaches into."""
    last = F.col("start") + F.col("size") - 1
    return placed.where("size > 0").select("doc_id", "source_no", "start", "size", F.explode(F.sequence(_block_of(F.col("start")), _block_of(last))).alias("block"))


def _schedule(sources: DataFrame) -> DataFrame:
    """All slots of the mix, each with its source and the words that it takes."""
    total = sources.agg(F.sum("slots")).first()[0] or 0
    bits = max(1, (total - 1).bit_length())
    owned = running_total(sources.where("slots > 0"), [], "source_no", "slots", "upto")
    lots = owned.withColumn("lot", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / LOT)))).repartition("source_no", "lot")
    number = F.explode(F.sequence(F.col("lot") * LOT, F.least(F.col("slots"), (F.col("lot") + 1) * LOT) - 1))
    slots = lots.withColumn("number", number)
    mirrored = F.reverse(F.lpad(F.bin(F.col("upto") - F.col("slots") + F.col("number")), bits, "0"))
    slots = slots.select("source_no", "source_size", "whole_target", "blocks", "block_size", "longer", F.conv(mirrored, 2, 10).cast("long").alias("position"), F.lit(1).alias("one"))
    turn = F.col("turn") - 1
    ranked = running_total(slots, ["source_no"], "position", "one", "turn").withColumn("block", turn % F.col("blocks"))
    left = F.col("whole_target") - F.floor(turn / F.col("blocks")).cast("long") * F.col("source_size")
    return ranked.select("position", "source_no", "block", _block_start(F.col("block")).alias("slot_start"), F.least(_block_start(F.col("block") + 1), left).alias("slot_end"))


def mix(docs: DataFrame, weight: Column, limit: int = 3, block_words: int = BLOCK_WORDS) -> Mix:
    """Plan a mix of ``docs`` (doc_id, text, source) as long as all of them.

    ``weight`` gives a source's weight from ``source`` and ``source_no``, its
    place in code-point order from 0; documents without a source form the last
    one. No word is taken more than ``limit`` times. Null and blank texts have no
    words and are never taken; repeated rows are documents of their own. Other
    columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = save_and_reload(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    numbered = dense_position(by_source.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"], "source_no")
    sources = save_and_reload(_with_blocks(with_targets(numbered, weight, limit), block_words), "mixed-sources")
    return Mix(sources, _placed(sizes, sources), _schedule(sources))
