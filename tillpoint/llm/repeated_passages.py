"""Removing long passages that occur more than once in a corpus, byte for byte.

A window is a run of LENGTH bytes. Its anchor is its leftmost GRAM bytes of least hash, so equal windows have equal
anchors at the same place. Neighbouring windows with one anchor form a stretch, about one for every 180 bytes.

1. Stretches that are equal as a whole, which is most of what is repeated, are found by grouping their digests.
2. Of the other stretches whose anchor occurs again, one of each kind is cut into pieces of PIECE windows. The bytes
   that all windows of a piece share become one symbol, so a piece is that symbol with PIECE - 1 bytes on either side.
   A suffix array over such pieces finds the windows that some but not all of their stretches share.
3. If more than CROWD different stretches have one anchor, as around a passage that very many texts hold, the windows of
   pieces whose shared bytes occur again are counted one by one instead. Equal windows have equal anchors, so they are
   always handled in the same way.

Pieces with the same shared bytes meet in one task, so CROWD bounds them; the number of tasks follows the number of
pieces. Counts of windows are combined before they are sent, so no task depends on how common a passage is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import SavedTables
from tillpoint.llm.suffix_array import common_prefixes, suffix_array
from tillpoint.llm.text_hashing import SubstringHasher
from tillpoint.sources.tables import read_table

LENGTH = 400
GRAM = 32
PIECE = 16
PIECES_AT_ONCE = 20_000
CROWD = 1_000
PIECE_SCHEMA = "row long, first long, left binary, right binary, shared long, alone boolean"
_PLACE = np.uint64((1 << 24) - 1)
_PART = 1 << 23  # windows handled at once, to bound memory and so that places fit their bits


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode(), np.uint8)


def stretches(data: np.ndarray) -> np.ndarray:
    """Rows of anchor, first window and last window for all windows of ``data``, and the anchor's hash as an unsigned number."""
    found = []
    for start in range(0, len(data) - LENGTH + 1, _PART):
        part = data[start : start + _PART + LENGTH - 1]
        hashes = SubstringHasher(part).runs(GRAM)
        least, width = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64), 1
        while width < LENGTH - GRAM + 1:
            step = min(width, LENGTH - GRAM + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchors = (least & _PLACE).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.append(first[1:], len(anchors)) - 1
        found.append(np.stack([anchors[first] + start, first + start, last + start, hashes[anchors[first]].view(np.int64)], axis=1))
    return np.concatenate(found) if found else np.zeros((0, 4), np.int64)


def _digest(data: bytes) -> int:
    """64 bits are enough: only strings that also share an anchor, or the bytes around them, are compared."""
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def _find_stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        parts = []
        for row, text in zip(batch["row"], batch["text"]):
            data = _bytes(text)
            if len(data) >= LENGTH:
                raw, found = data.tobytes(), stretches(data)
                parts.append((row, found, [_digest(raw[a : b + LENGTH]) for _, a, b, _ in found.tolist()]))
        if parts:
            found = np.concatenate([f for _, f, _ in parts])
            rows = np.repeat([row for row, _, _ in parts], [len(f) for _, f, _ in parts])
            yield pd.DataFrame({"row": rows, "first": found[:, 1], "last": found[:, 2], "anchor": found[:, 3], "digest": [x for _, _, d in parts for x in d]})


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of the stretches listed in ``wanted``: row, the first window, its bytes before and after the shared ones."""
    for batch in batches:
        out = []
        for row, text, wanted in zip(batch["row"], batch["text"], batch["wanted"]):
            data = _bytes(text)
            raw, alone = data.tobytes(), {x["first"]: x["alone"] for x in wanted}
            pieces: dict[int, bool] = {}  # two anchors may lead to the same piece
            for anchor, first, last, _ in stretches(data).tolist():
                if first in alone:
                    for n in range((anchor - last) // PIECE, (anchor - first) // PIECE + 1):
                        high = anchor - PIECE * n
                        pieces[high] = pieces.get(high, False) or alone[first]
            for high, is_alone in pieces.items():
                low = high - PIECE + 1
                left, right = raw[max(low, 0) : high], raw[low + LENGTH : high + LENGTH]
                out.append((row, max(low, 0), left, right, _digest(raw[high : low + LENGTH]), is_alone))
        yield pd.DataFrame(out, columns=["row", "first", "left", "right", "shared", "alone"])


def _repeated_in_crowds(crowded: DataFrame, tables: SavedTables) -> DataFrame:
    """row, first and last of the runs of windows that occur more than once, in the ``wanted`` stretches of ``crowded`` texts."""
    pieces = tables.save(crowded.mapInPandas(_cut, PIECE_SCHEMA))
    common = tables.save(pieces.groupBy("shared").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    starts = F.sequence(F.lit(0), F.least(F.length("left"), F.length("left") + F.length("right") + 1 - PIECE))
    windows = pieces.join(common, "shared").withColumn("i", F.explode(starts)).select(
        "row", (F.col("first") + F.col("i")).alias("at"), "shared", "alone",
        F.expr("substring(left, i + 1)").alias("left"), F.expr(f"substring(right, 1, {PIECE - 1} - length(left) + i)").alias("right"),
    )
    windows = tables.save(windows)
    tables.drop(pieces, common)
    content = ["shared", "left", "right"]
    repeated = tables.save(windows.groupBy(*content).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    found = windows.where("alone").join(repeated, content)
    run = F.col("at") - F.dense_rank().over(Window.partitionBy("row").orderBy("at"))  # two pieces can hold the same window
    runs = found.withColumn("run", run).groupBy("row", "run").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    runs = tables.save(runs.drop("run"))
    tables.drop(windows, repeated)
    return runs


def _last_window(left: bytes, right: bytes) -> int:
    """Where in a piece its last window starts; the text's ends cut some pieces short."""
    return min(len(left), len(left) + len(right) + 1 - PIECE)


def _repeated_windows(pieces: pd.DataFrame) -> pd.DataFrame:
    """row, first and last of the windows that occur in more than one of the pieces."""
    pieces = pieces[pieces.duplicated("shared", keep=False)]
    # Equal pieces repeat as a whole. One of each kind stays, for other pieces to be compared with.
    content = ["left", "shared", "right"]
    copied = pieces.duplicated(content, keep=False)
    whole = pieces[copied & pieces["alone"]]
    out = [[row, first, first + _last_window(left, right)] for row, first, left, right in zip(whole["row"], whole["first"], whole["left"], whole["right"])]
    pieces = pieces.assign(alone=pieces["alone"] & ~copied).drop_duplicates(content)
    pieces = pieces[pieces.duplicated("shared", keep=False)]
    text: list[int] = []
    starts, names = [], {}
    kinds = len(pieces)
    for left, right, shared in zip(pieces["left"], pieces["right"], pieces["shared"]):
        starts.append(len(text))
        # Bytes, then one symbol for each string of shared bytes, then one that ends only this piece.
        text += [*left, 256 + names.setdefault(shared, len(names)), *right, 256 + kinds + len(starts)]
    longest = common_prefixes(text, suffix_array(text)) if text else []
    for row, first, left, right, alone, start in zip(pieces["row"], pieces["first"], pieces["left"], pieces["right"], pieces["alone"], starts):
        if alone:
            run = None
            for i in range(_last_window(left, right) + 1):
                if longest[start + i] < PIECE:
                    run = None
                elif run is None:
                    out.append(run := [row, first + i, first + i])
                else:
                    run[2] = first + i
    return pd.DataFrame(out, columns=["row", "first", "last"], dtype="int64")


def _remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for key, text, found in zip(batch["id"], batch["text"], batch["found"]):
            data = _bytes(text)
            change = np.zeros(len(data) + 1, np.int64)
            for x in found if found is not None else ():
                change[x["first"]] += 1
                change[x["last"] + LENGTH] -= 1
            gone = np.cumsum(change[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
            out.append((key, len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        yield pd.DataFrame(out, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"]).astype({"id": "Int64"})


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, n_bytes, n_removed, n_spans (runs removed) and kept (the bytes that stay).

    Every byte is removed that a string of LENGTH bytes covers which also starts anywhere else, in the same text too.
    Null texts count as empty; texts of fewer bytes than LENGTH stay whole. Repeated rows are copies of each other. Other
    columns aren't read; an empty table gives no rows.
    """
    id_, text = F.col(id_col).cast("long"), F.col(text_col)
    texts = docs.select(id_.alias("id"), text.alias("text"), F.xxhash64(id_, text).alias("row"))
    tables = SavedTables(docs.sparkSession)
    places = tables.save(
        texts.select("row", "text").mapInPandas(_find_stretches, "row long, first long, last long, anchor long, digest long")
    )
    common = tables.save(places.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    spans = tables.save(places.join(common, "anchor"))  # most anchors occur once, and their stretches stay
    tables.drop(places, common)
    kinds = spans.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
    kinds = tables.save(kinds)
    whole = spans.join(kinds.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
    whole = tables.save(whole.select("row", "first", "last"))
    tables.drop(spans)
    mixed = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    unsure = kinds.join(mixed, "anchor").select("one.*", "anchor", (F.col("n") == 1).alias("alone"), (F.col("kinds") > CROWD).alias("crowded"))
    unsure = tables.save(unsure)
    tables.drop(kinds)
    windows = unsure.where("not crowded").agg(F.sum(F.col("last") - F.col("first") + 2 * PIECE)).first()[0] or 0
    tasks = windows // PIECE // PIECES_AT_ONCE + 1
    stretch = F.struct("first", "alone")
    wanted = tables.save(
        unsure.groupBy("row").agg(
            F.collect_list(F.when(~F.col("crowded"), stretch)).alias("few"), F.collect_list(F.when(F.col("crowded"), stretch)).alias("crowded")
        )
    )
    # Written once for both ways of comparing, because picking these texts can shuffle all others too.
    listed = tables.save(texts.select("row", "text").join(wanted, "row"))
    few, crowded = (listed.where(F.size(kind) > 0).select("row", "text", F.col(kind).alias("wanted")) for kind in ("few", "crowded"))
    part = tables.save(
        few.mapInPandas(_cut, PIECE_SCHEMA)
        .groupBy(F.pmod(F.xxhash64("shared"), F.lit(tasks)).alias("task"))
        .applyInPandas(_repeated_windows, "row long, first long, last long")
    )
    repeated = whole.unionByName(part)
    if not crowded.isEmpty():
        repeated = repeated.unionByName(_repeated_in_crowds(crowded, tables))
    found = tables.save(repeated.groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("found")))
    tables.drop(unsure, wanted, listed, whole, part)
    return (
        texts.join(found, "row", "left")
        .select("id", "text", "found")
        .mapInPandas(_remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumnRenamed("id", id_col)
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Remove repeated passages from ``documents``: bytes and runs removed, and a digest of the bytes that stay."""
    kept = remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
