"""Removal of multi-line passages that repeat across a corpus.

Lines are grouped into chunks by their content: a rolling hash over the hashes of neighbouring lines
says where a chunk ends. An inserted line moves only the boundaries near it, so a long passage falls
into the same chunks in every document. What long chunks leave, such as a passage's ends, is cut again
into shorter ones, down to two lines. Of chunks with the same bytes the first stays.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.llm import work
from riskspark.llm.work import let

#: Line feeds before a line that is not blank: blank lines belong to the line above them.
LINE_END = r"\n(?=[^\S\n]*\S)"

#: Bits that remember which digests repeat.
SLOTS = 2**27


def lines_of(text: Column) -> Column:
    """Lines that joined by line feeds give the text again, each with the blank lines below it; null counts as empty."""
    return F.split(F.coalesce(text, F.lit("")), LINE_END, -1)


def split(piece: Column, mean_lines: int) -> Column:
    """Array of (first, lines, after): a piece of a text cut where the hash over a line and the one below it says so.

    A cut falls on one of ``mean_lines`` hash values. ``first`` numbers a chunk's first line, and ``after`` is
    the line below the chunk, null at the end of the text.
    """
    hashes = F.transform(F.concat(piece["lines"], F.array(piece["after"])), lambda line: F.xxhash64(line))
    cut_here = lambda at, i: F.pmod(F.xxhash64(F.get(at, i - 1), F.get(at, i)), F.lit(mean_lines)) == 0
    size = F.size(piece["lines"])
    ends = lambda at: F.filter(F.sequence(F.lit(1), size), lambda i: (i == size) | cut_here(at, i))
    below = lambda end: F.when(end < size, F.get(piece["lines"], end)).otherwise(piece["after"])
    chunk = lambda start, end: F.struct((piece["first"] + start).alias("first"), F.slice(piece["lines"], start + 1, end - start).alias("lines"), below(end).alias("after"))
    chunks = lambda ends: F.zip_with(F.concat(F.array(F.lit(0)), F.slice(ends, F.lit(1), F.size(ends) - 1)), ends, chunk)
    return let(hashes, lambda at: let(ends(at), chunks))


def content(chunk: Column) -> Column:
    """A chunk's lines and the line below it, without the blank lines that follow."""
    above = F.when(chunk["after"].isNotNull(), chunk["lines"]).otherwise(F.slice(chunk["lines"], 1, F.size(chunk["lines"]) - 1))
    last = F.coalesce(chunk["after"], F.element_at(chunk["lines"], -1))
    return F.array_join(F.concat(above, F.array(F.substring_index(last, "\n", 1))), "\n")


def maybe_in(parts: DataFrame, digests: DataFrame) -> DataFrame:
    """``parts`` whose digest may be among ``digests``: all that are, and few others while these are far fewer than ``SLOTS``.

    Every digest sets one of ``SLOTS`` bits, 16 MB in all, which each task gets to drop most parts before they are shuffled.
    """
    slot = F.pmod("digest", F.lit(SLOTS)) + 1
    bits = digests.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substr("bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = parts.withColumn("bucket", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "bucket")
    return marked.where(byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0).drop("bucket", "bits")


def later_copies(parts: DataFrame, name: str, unseen: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``parts`` (digest, content, place, n) that ``unseen`` leaves and whose very bytes an earlier place has too.

    Digests only tell which parts are worth comparing, and no other part's text is shuffled. The places of
    the first ones are written, so that a part with very many copies can be dealt to several tasks when it
    is compared with its first one.
    """
    repeated = work.saved(unseen(parts.drop("content", "place", "n")).groupBy("digest").count().where("count > 1").select("digest"), f"{name}-digests")
    compared = work.saved(unseen(maybe_in(parts, repeated)).select("content", "place", "n"), f"{name}-compared")
    first = compared.groupBy("content").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    first = work.saved(first.select("content", "first"), f"{name}-first")
    return compared.join(first, "content").where("place != first").select("place.at", F.col("place.line").alias("first"), "n")


def remove_repeated(docs: DataFrame, mean_lines: Sequence[int] = (4, 1), digest: Callable[[Column], Column] = F.xxhash64, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_lines, n_removed, text) per row of ``docs``, text without repeated passages.

    Chunks of about ``mean_lines`` lines and the line below them are compared, one scale after the other;
    what an earlier scale found is not compared again. The scale of one line has all pairs of neighbouring lines.

    A line goes when it stands in a passage of two or more lines, not counting blank ones, that was
    there before; blank lines below it go with it. Before means in a row of a smaller id (rows without
    an id come last), then earlier in the files and in the text; so the second of two repeated rows
    keeps its text only if that is a single line. A null text is an empty one.
    """
    docs, at = work.numbered(docs)
    docs = docs.select(at.alias("at"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "at", F.col("chunk.first").alias("line"))
    pieces = docs.select("at", "doc_id", F.struct(F.lit(0).alias("first"), lines_of(F.col("text")).alias("lines"), F.lit(None).cast("string").alias("after")).alias("chunk"))
    copied: list[DataFrame] = []

    def unseen(parts: DataFrame) -> DataFrame:
        # An anti join would be moved before the step that drops most parts, and shuffle the text of all.
        for coarser, found in enumerate(copied):
            seen = found.select("at", F.col("first").alias(f"first_{coarser}"), F.lit(True).alias("seen"))
            parts = parts.join(seen.hint("merge"), ["at", f"first_{coarser}"], "left").where("seen is null").drop("seen")
        return parts

    for scale, lines in enumerate(mean_lines):
        pieces = pieces.withColumn("chunk", F.explode(split(F.col("chunk"), lines))).withColumn(f"first_{scale}", F.col("chunk.first"))
        several = pieces.withColumn("n", F.size("chunk.lines") + F.col("chunk.after").isNotNull().cast("int")).where((F.col("n") > 1) & F.get("chunk.lines", F.lit(0)).rlike(r"\S"))
        parts = several.withColumn("content", content(F.col("chunk"))).select("at", *[f"first_{s}" for s in range(scale)], digest(F.col("content")).alias("digest"), "content", place.alias("place"), "n")
        copied.append(work.saved(later_copies(parts, f"chunks-{lines}", unseen), f"copied-{lines}"))
    gone = reduce(DataFrame.unionByName, copied).select("at", F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("line"))
    removed = gone.groupBy("at").agg(F.collect_set("line").alias("removed"))

    nothing = F.array().cast("array<int>")
    stays = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.coalesce("removed", nothing)), lambda i: F.get(lines, i))
    count = lambda value: F.length(value) - F.length(F.replace(value, F.lit("\n"), F.lit(""))) + 1
    own = docs.join(removed.hint("merge"), "at", "left").select("doc_id", count(F.coalesce("text", F.lit(""))).alias("n_lines"), let(lines_of(F.col("text")), stays).alias("kept"))
    own = own.select("doc_id", "n_lines", F.size("kept").alias("some"), F.array_join("kept", "\n").alias("text"))
    return own.select("doc_id", "n_lines", (F.col("n_lines") - F.when(F.col("some") > 0, count(F.col("text"))).otherwise(0)).alias("n_removed"), "text")


def clean_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` without the multi-line passages that an earlier document holds."""
    return remove_repeated(work.read(spark, base_dir, "documents"))
