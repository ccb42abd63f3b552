"""Chat and mail threads without their quotations.

Lines that begin with quotation marks (>) repeat earlier messages. Each passage of quoted lines is normalised, hashed and
linked to the latest earlier message of the conversation that wrote it. If a passage was changed, its parts of 1, 2, 4, ...
lines still find their originals. The longest passage of the least nested quotation names the message that is answered.
Messages are then put in reply order, with the quotations removed, and rendered with their roles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import saved
from tillpoint.llm.text_hashing import SubstringHasher
from tillpoint.sources.tables import read_table

_MARKS = r"^(?:[ \t]*>)+"
#: A line that announces a quotation, such as "On Monday, Ann wrote:".
_ANNOUNCES = r"(?i)^\s*(?:on\b.*\bwrote|am\b.*\bschrieb.*|le\b.*\bécrit|el\b.*\bescribió)\s*:\s*$"


def quoted_lines(text: Column) -> Column:
    """The lines of a text as structs of level (0: the author's own) and line (without its quotation marks)."""
    lines = F.split(F.coalesce(text, F.lit("")), r"\r\n|\r|\n", -1)
    return F.transform(
        lines,
        lambda x: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(x, _MARKS, 0), r"[^>]", "")).alias("level"),
            F.regexp_replace(x, _MARKS + "[ \t]?", "").alias("line"),
        ),
    )


def _name(line: Column) -> Column:
    """A hash of the letters and digits of a line, in lower case; null if it has none."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.trim(plain) != "", F.xxhash64(F.trim(plain)))


def without_quotations(lines: Column) -> Column:
    """The author's own text: lines of level 0, but for those that announce the quotation after them."""
    following = F.transform(lines, lambda x, i: F.coalesce(F.get(lines, i + 1)["level"], F.lit(0)))
    own = F.filter(
        F.arrays_zip(lines.alias("at"), following.alias("next")),
        lambda x: (x["at"]["level"] == 0) & ~((x["next"] > 0) & x["at"]["line"].rlike(_ANNOUNCES)),
    )
    return F.trim(F.array_join(F.transform(own, lambda x: x["at"]["line"]), "\n"), F.lit(" \t\n"))


def _passages(names: list[int], sizes: list[int]) -> Iterator[tuple[int, int]]:
    """size and hash of all distinct runs of so many lines, given the lines' hashes."""
    hasher = SubstringHasher(np.array(names, np.int64).view(np.uint8))
    for size in sizes:
        at = 8 * np.arange(len(names) - size + 1)
        for name in np.unique(hasher(at, at + 8 * size).view(np.int64)).tolist():
            yield size, name


def _quoted_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every run of quoted lines of one level, and its parts whose number of lines is a power of two."""
    for batch in batches:
        out = []
        for conv_id, turn, lines in zip(batch["conv_id"], batch["turn"], batch["lines"]):
            for level, run in groupby(lines, key=lambda x: x["level"]):
                if level:
                    names = [x["name"] for x in run]
                    sizes = {len(names), *(1 << i for i in range(len(names).bit_length()))}
                    out += [(conv_id, turn, level, *found) for found in _passages(names, sorted(sizes))]
        yield pd.DataFrame(out, columns=["conv_id", "turn", "level", "size", "name"])


def _own_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The author's own passages of as many lines as the conversation's quotations have."""
    for batch in batches:
        out = []
        for conv_id, turn, lines, sizes in zip(batch["conv_id"], batch["turn"], batch["lines"], batch["sizes"]):
            names = [x["name"] for x in lines if not x["level"]]
            out += [(conv_id, turn, *found) for found in _passages(names, [n for n in sizes if n <= len(names)])]
        yield pd.DataFrame(out, columns=["conv_id", "turn", "size", "name"])


def reply_links(messages: DataFrame) -> DataFrame:
    """conv_id, turn and reply_to for messages that quote an earlier turn; ``messages`` has conv_id, turn and lines.

    Passages and their quotations are read in the order of turns, so a common passage makes no pairs.
    """
    placed = messages.where("conv_id is not null and turn is not null").select("conv_id", "turn", "lines")
    quoting = placed.where(F.exists("lines", lambda x: x["level"] > 0))
    named = lambda df: df.withColumn(
        "lines",
        F.filter(
            F.transform("lines", lambda x: F.struct(x["level"].alias("level"), _name(x["line"]).alias("name"))),
            lambda x: x["name"].isNotNull(),
        ),
    )
    quoted = saved(named(quoting).mapInPandas(_quoted_passages, "conv_id long, turn long, level int, size int, name long"))
    sizes = quoted.groupBy("conv_id").agg(F.collect_set("size").alias("sizes"))
    own = named(placed.join(sizes, "conv_id")).mapInPandas(_own_passages, "conv_id long, turn long, size int, name long")
    originals = own.join(quoted.select("conv_id", "name").distinct(), ["conv_id", "name"], "left_semi")
    earlier = Window.partitionBy("conv_id", "name").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return (
        quoted.unionByName(originals.withColumn("level", F.lit(0)))
        .withColumn("original", F.max(F.when(F.col("level") == 0, F.col("turn"))).over(earlier))
        .where("level > 0 and original is not null")
        .groupBy("conv_id", "turn")
        .agg(F.max(F.struct(-F.col("level"), "size", "original"))["original"].alias("reply_to"))
    )


def thread_starts(links: DataFrame) -> DataFrame:
    """Add ``thread``, the first turn of each reply's chain, in as many rounds as the logarithm of the longest chain."""
    known = saved(links.withColumn("thread", F.col("reply_to")))
    while True:
        earlier = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("earlier"))
        nearer = saved(known.join(earlier, ["conv_id", "thread"], "left"))
        if nearer.where("earlier is not null").isEmpty():
            return known
        known = saved(nearer.select("conv_id", "turn", "reply_to", F.coalesce("earlier", "thread").alias("thread")))


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message (conv_id, turn, role, text), in reply order: thread, turn, reply_to, role, text, formatted.

    ``text`` has no quotations. A reply follows the thread it answers: messages are sorted by conversation, by the turn
    that began their thread, and by their own turn. Messages that quote nothing known begin a thread. Null texts count
    as empty. Messages without a conversation or turn are kept, without links. Messages that share a turn count as one
    when they are quoted. Other columns aren't read; an empty table gives no rows.
    """
    parsed = messages.select("conv_id", "turn", "role", quoted_lines(F.col("text")).alias("lines"))
    links = thread_starts(reply_links(parsed))
    own = parsed.select("conv_id", "turn", "role", without_quotations(F.col("lines")).alias("text"))
    role = F.coalesce("role", F.lit("unknown"))
    return (
        own.join(links, ["conv_id", "turn"], "left")
        .select("conv_id", F.coalesce("thread", "turn").alias("thread"), "turn", "reply_to", "role", "text")
        .withColumn("formatted", F.concat(F.lit("<|"), role, F.lit("|>\n"), "text", F.lit("\n<|end|>\n")))
        .orderBy("conv_id", "thread", "turn")
    )


def conversation_threads(spark: SparkSession, base_dir: str) -> DataFrame:
    """All messages of ``conversations`` in reply order, without quotations, ready to be joined into training texts."""
    return link_quotations(read_table(spark, base_dir, "conversations"))
