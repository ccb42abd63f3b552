"""Near-duplicate documents: a multi-index join of b-bit MinHash signatures, confirmed on full shingle sets.

A signature has SIZE values of 16 bits. Two texts of similarity s differ in (1 - s) * SIZE of them on average; pairs
that differ in at most MAX_DISTANCE are candidates. The signature is split into chunks of CHUNK values. Among fewer
than two errors per chunk on average, some chunk has at most one, so keys made of each chunk without one of its
values meet in a bucket for every pair under the threshold.

Buckets aren't expanded into pairs. Each has two leaders: the member whose keys are the most common, as the original of
many copies is, and the one with the least hash. A text is compared with the LEADERS leaders that it shares the most
buckets with. Links that the full sets confirm form components, which joins most of what belongs together.

In some buckets members may still be apart without having been compared, such as copies that changed a lot, or pages that
only share a template. These texts meet once more by their rarest shingles: of two similar texts, the first shingle in
common, from rare to common, is among the first quarter of either. So no pair under the threshold is left out, while texts
whose common part is a template rarely meet. Here a text meets whole components instead of each of their members. It is
then compared with blocks of members at once, on full sets, as one link is enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tillpoint.llm.components import connected_components
from tillpoint.llm.storage import SavedTables, broadcast_if_small
from tillpoint.llm.text_hashing import mixed, shingles
from tillpoint.sources.tables import read_table

SIZE = 96
CHUNK = 4
MAX_DISTANCE = 42
ROWS_AT_ONCE = 128
LEADERS = 2
BLOCK = 256  # members of a component, and texts compared with them, that a task holds at once
assert MAX_DISTANCE < 2 * SIZE // CHUNK
_MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, SIZE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signature(hashes: np.ndarray) -> bytes:
    """SIZE MinHash values of 16 bits for a non-empty set of hashes, in slices to bound memory."""
    least = np.full(SIZE, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(hashes), 2048):
        least = np.minimum(least, (hashes[i : i + 2048, None] * _MULTIPLIERS).min(axis=0))
    return (mixed(least) >> np.uint64(48)).astype("<u2").tobytes()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list]]:
    """The columns of a few rows at a time, so that a task never holds a whole batch of texts as Python strings."""
    for batch in batches:
        for i in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(i, ROWS_AT_ONCE).to_pydict()


def _profiles(words: int):
    schema = pa.schema([("id", pa.int64()), ("n_shingles", pa.int64()), ("name", pa.binary()), ("signature", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            sets = [shingles(text, words) for text in rows["text"]]
            names = [hashlib.blake2b(found.tobytes(), digest_size=16).digest() for found in sets]
            signatures = [signature(found) if len(found) else None for found in sets]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([rows["id"], map(len, sets), names, signatures], schema.types)], schema=schema)

    return run


@F.pandas_udf(IntegerType())
def _distance(a: pd.Series, b: pd.Series) -> pd.Series:
    """In how many values two signatures differ."""
    values = lambda s: np.frombuffer(b"".join(s), "<u2").reshape(-1, SIZE)
    return pd.Series((values(a) != values(b)).sum(axis=1), dtype="int32")


def _similar_pairs(words: int, percent: int):
    """Keep the pairs (a, b) whose texts have enough shingles in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, two = None, None
        for rows in _slices(batches):
            kept = []
            for a, b, text_a, text_b in zip(rows["a"], rows["b"], rows["text_a"], rows["text_b"]):
                if two is None or text_b != leader:  # leaders come again and again
                    leader, two = text_b, shingles(text_b, words)
                one = shingles(text_a, words)
                common = len(np.intersect1d(one, two, assume_unique=True))
                if common and 100 * common >= percent * (len(one) + len(two) - common):
                    kept.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array([pair[i] for pair in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    return run


def _chunk_keys():
    """For every chunk and each of its values, a key of the chunk's other values."""
    value = lambda i: F.substring("signature", 2 * i + 1, 2)
    keys = []
    for start in range(0, SIZE, CHUNK):
        for left_out in range(start, start + CHUNK):
            keys.append(F.xxhash64(F.lit(left_out), *[value(i) for i in range(start, start + CHUNK) if i != left_out]))
    return F.array(*keys)


def _buckets(classes: DataFrame, tables: SavedTables) -> DataFrame:
    """key, id, and common (how often the id's keys occur), for keys that at least two classes have."""
    keys = classes.select("id", F.explode(_chunk_keys()).alias("key"))
    shared = tables.save(keys.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1"))
    members = tables.save(keys.join(shared, "key"))
    tables.drop(shared)
    buckets = tables.save(members.join(members.groupBy("id").agg(F.sum("members").alias("common")), "id").drop("members"))
    tables.drop(members)
    return buckets


def _leader_pairs(buckets: DataFrame, tables: SavedTables) -> DataFrame:
    """Pairs (a, b) of each text and the LEADERS leaders that it shares the most buckets with."""
    by_common, by_hash = F.struct("common", "id"), F.struct(F.xxhash64("id").alias("hash"), "id")
    two = F.array_distinct(F.array(F.max(by_common)["id"], F.min(by_hash)["id"]))
    leaders = tables.save(buckets.groupBy("key").agg(two.alias("leaders")))
    met = buckets.join(leaders, "key").select(F.col("id").alias("a"), F.explode("leaders").alias("b")).where("a != b")
    times = met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("times"))
    best = F.slice(F.sort_array(F.collect_list(F.struct("times", "b")), asc=False), 1, LEADERS)
    pairs = tables.save(times.groupBy("a").agg(best.alias("best")).select("a", F.explode("best.b").alias("b")))
    tables.drop(leaders)
    return pairs


def _with_component(ids: DataFrame, component: DataFrame) -> DataFrame:
    """``ids`` with each id's component, which is the id itself if it has no links yet."""
    known = ids.join(component.withColumnRenamed("node", "id"), "id", "left")
    return known.withColumn("component", F.coalesce("component", "id"))


def _still_apart(buckets: DataFrame, component: DataFrame, tables: SavedTables) -> DataFrame:
    """id and component of the texts that share a bucket with another component."""
    ends = _with_component(buckets, component).groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed_keys = tables.save(ends.where("low != high").select("key"))
    ids = tables.save(_with_component(buckets.join(mixed_keys, "key").select("id").distinct(), component))
    tables.drop(mixed_keys)
    return ids


def _shingle_rows(words: int):
    """One row for every shingle of a text, with 32 bits of its hash as key and the size n of the text's set."""
    schema = pa.schema([("id", pa.int64()), ("version", pa.int64()), ("n", pa.int64()), ("key", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _slices(batches):
            sets = [shingles(text, words) for text in rows["text"]]
            sizes = np.array([len(found) for found in sets], np.int64)
            keys = (mixed(np.concatenate(sets)) >> np.uint64(32)).astype(np.uint32).view(np.int32)
            columns = [np.repeat(np.array(c, np.int64), sizes) for c in (rows["id"], rows["version"], sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, keys)], schema=schema)

    return run


def _by_rare_shingles(texts: DataFrame, apart: DataFrame, words: int, percent: int, tables: SavedTables) -> DataFrame:
    """key, id, component, n and left: the shingles that can be the first that a text has in common with a similar one.

    Shingles are ordered from rare to common, and ``left`` counts those from this one on. Shingles of a single text lead
    to no other and only take their places. A shingle is left out where too few come after it for any text that has it.
    """
    versions = texts.select("id", F.xxhash64("text").alias("version"), "text")  # an id may have several texts
    rows = tables.save(versions.mapInArrow(_shingle_rows(words), "id long, version long, n long, key int"))
    shared = tables.save(rows.groupBy("key").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1"))
    in_order = F.array_sort(F.collect_list(F.struct("rows", "key")))
    ordered = rows.join(shared, "key").groupBy("id", "version", "n").agg(in_order.alias("shared"))
    ordered = ordered.withColumn("own", F.col("n") - F.size("shared"))
    least_common = f"(n * {percent} + 99) div 100"
    places = F.expr(f"cast(greatest(n - {least_common} + 1 - own, 0) as int)")
    first = ordered.select("id", "n", "own", F.posexplode(F.slice("shared", F.lit(1), places)).alias("at", "shingle"))
    keys = first.select("shingle.key", "id", "n", (F.col("n") - F.col("own") - F.col("at")).alias("left"))
    keys = tables.save(keys.join(apart, "id"))
    tables.drop(rows, shared)
    ends = keys.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
    ends = tables.save(ends.where("low != high").select("key", "least"))
    enough = f"{100 + percent} * left >= {percent} * (n + greatest(least, {least_common}))"
    useful = tables.save(keys.join(ends, "key").where(enough).drop("least"))
    tables.drop(keys, ends)
    return useful


def _visits(keys: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of an id and a target, another component that may have a similar text.

    Members of a key's largest component stay; those of the others visit it and each other.
    """
    groups = keys.groupBy("key", "component").agg(
        F.count(F.lit(1)).alias("size"), F.max("left").alias("most_left"), F.min("n").alias("low"), F.max("n").alias("high")
    )
    largest = groups.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("largest"))
    visitors = keys.join(largest, "key").where("component != largest")
    pairs = visitors.join(groups.withColumnRenamed("component", "target"), "key")
    enough = f"{percent} * low <= 100 * n and 100 * high >= {percent} * n and {100 + percent} * least(left, most_left) >= {percent} * (n + low)"
    return pairs.where(f"(target = largest or target < component) and {enough}").select("id", "target").distinct()


def _block_links(words: int, percent: int):
    """For each visitor of a block, a link (a, b) to one of the block's members that has enough shingles in common."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        members, visitors = block[~block["visits"]], block[block["visits"]]
        links = []
        if len(members) and len(visitors):
            sets = [shingles(text, words) for text in members["text"]]
            sizes, every = np.array([len(found) for found in sets]), np.concatenate(sets)
            owner = np.repeat(np.arange(len(sets)), sizes)
            for a, text in zip(visitors["id"], visitors["text"]):
                one = shingles(text, words)
                if len(one):
                    at = np.minimum(np.searchsorted(one, every), len(one) - 1)
                    common = np.bincount(owner[one[at] == every], minlength=len(sets))
                    similar = np.flatnonzero((common > 0) & (100 * common >= percent * (len(one) + sizes - common)))
                    links += [(a, members["id"].iloc[i]) for i in similar[:1]]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return run


def _links_of_visits(visits: DataFrame, texts: DataFrame, apart: DataFrame, words: int, percent: int, tables: SavedTables) -> DataFrame:
    """Links (a, b) between visitors and members of their targets, at least one wherever there are any.

    Members and visitors of a target are dealt into parts of about BLOCK, and every part of one meets every part of the other.
    """
    parts = lambda name: F.expr(f"count(1) div {BLOCK} + 1").alias(name)
    visitor_parts = visits.groupBy("target").agg(parts("visitor_parts"))
    members = apart.withColumnRenamed("component", "target")
    grid = tables.save(members.groupBy("target").agg(parts("member_parts")).join(visitor_parts, "target"))
    part = lambda name: F.pmod(F.xxhash64("id"), name)
    every_part = lambda name: F.explode(F.sequence(F.lit(0).cast("long"), F.col(name) - 1))
    seats = lambda ids, member, visitor, visit: ids.join(grid, "target").select(
        "id", "target", member("member_parts").alias("member_part"), visitor("visitor_parts").alias("visitor_part"), F.lit(visit).alias("visits")
    )
    seated = tables.save(seats(members, part, every_part, False).unionByName(seats(visits, every_part, part, True)))
    blocks = texts.join(broadcast_if_small(seated), "id").groupBy("target", "member_part", "visitor_part")
    links = tables.save(blocks.applyInPandas(_block_links(words, percent), "a long, b long"))
    tables.drop(grid, seated)
    return links


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 75
) -> DataFrame:
    """One row per row of ``docs``: its id, n_shingles, component_id and kept.

    Documents are linked if the sets of their distinct runs of ``words`` words have at least ``percent`` per cent of
    their union in common. ``component_id`` is the smallest id reachable over links, and that document is kept. Texts
    without words (null, empty, blank) have no shingles and stay alone. Rows that share an id count as one document.
    Rows without an id are linked only to documents with the same set. Other columns aren't read; an empty table gives
    no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    tables = SavedTables(docs.sparkSession)
    profiles = tables.save(texts.mapInArrow(_profiles(words), "id long, n_shingles long, name binary, signature binary"))
    filled = profiles.where("n_shingles > 0")
    classes = tables.save(filled.groupBy("name").agg(F.min("id").alias("id"), F.min("signature").alias("signature")))
    nodes = classes.where("id is not null").select("id", "signature")
    buckets = _buckets(nodes, tables)
    wanted = tables.save(buckets.select("id").distinct())
    shared_texts = tables.save(texts.join(broadcast_if_small(wanted), "id").dropDuplicates(["id", "text"]))
    tables.drop(wanted)
    side = lambda df, name, value: df.select(F.col("id").alias(name), F.col(value).alias(f"{value}_{name}"))

    pairs = _leader_pairs(buckets, tables)
    signed = pairs.join(side(nodes, "a", "signature"), "a").join(side(nodes, "b", "signature"), "b")
    near = tables.save(signed.where(_distance("signature_a", "signature_b") <= MAX_DISTANCE).select("a", "b"))
    tables.drop(pairs)
    both = near.join(side(shared_texts, "a", "text"), "a").join(side(shared_texts, "b", "text"), "b")
    links = tables.save(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar_pairs(words, percent), "a long, b long"))
    tables.drop(near)
    component = connected_components(links, tables)
    apart = _still_apart(buckets, component, tables)
    if not apart.isEmpty():
        keys = _by_rare_shingles(shared_texts.join(apart.select("id"), "id"), apart, words, percent, tables)
        visits = tables.save(_visits(keys, percent))
        found = _links_of_visits(visits, shared_texts, apart, words, percent, tables)
        tables.drop(keys, visits)
        if not found.isEmpty():
            component = connected_components(links.unionByName(found), tables)
    tables.drop(apart)
    tables.drop(buckets, shared_texts)
    of_class = tables.save(classes.join(component, classes["id"] == component["node"], "left").select("name", F.coalesce("component", "id").alias("component")))
    tables.drop(classes)
    alone = profiles.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component"))
    linked = filled.join(of_class, "name").select("id", "n_shingles", "component")
    return linked.unionByName(alone).select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("id").eqNullSafe(F.col("component")).alias("kept"),
    )


def near_document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group near-duplicate texts of ``documents`` and mark the document of each group that stays."""
    return near_copies(read_table(spark, base_dir, "documents"))
