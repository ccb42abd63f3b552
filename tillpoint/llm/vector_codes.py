"""Vector codes: product quantization with codebooks fitted by ball k-means, exactly and in whole numbers.

Vectors are cut into equal parts, and each part position has its own small codebook. All parts nearest to an entry form
its ball, around the entry and with the radius of its farthest part. By the triangle inequality, a part can only move to
an entry that is at most twice as far from its own entry as the part is. So

- entries more than two radii away are no neighbours of a ball, and no part of it is compared with them;
- parts in a ball's stable core, within half the distance to its nearest neighbour, stay without any comparison;
- every other part lies in a ring between two neighbours' half distances, and meets the neighbours up to that ring only.

Spark deals the vectors into packed blocks. Each round reads the blocks and writes them anew with their codes and with
sums for each entry; only these sums, of a fixed size for each position, are added up and reach the driver.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.storage import SavedTables, broadcast_if_small
from tillpoint.sources.tables import read_table

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components in one packed block of vectors.
BLOCK = 1 << 19
#: Whole numbers below this have squared distances of 64 bits; larger ones are computed with Python's integers.
FAST = 1 << 22
LEAST, MOST = -(1 << 63), (1 << 63) - 1

_SUMS = pa.list_(pa.struct([("part", pa.int32()), ("entry", pa.int32()), ("n", pa.int64()), ("radius", pa.float64()), ("total", pa.list_(pa.decimal128(38)))]))
_BLOCK = pa.schema([("ids", pa.list_(pa.int64())), ("labels", pa.list_(pa.string())), ("vectors", pa.binary()), ("codes", pa.binary()), ("sums", _SUMS)])
_BLOCK_SQL = (
    "ids array<long>, labels array<string>, vectors binary, codes binary, "
    "sums array<struct<part: int, entry: int, n: long, radius: double, total: array<decimal(38,0)>>>"
)


class Layout(NamedTuple):
    """How the vectors of a table are stored and cut."""

    length: int
    number: str
    parts: int


class Codebook(NamedTuple):
    """One position's entries, and for every ball its neighbours by distance, with squared distances."""

    entries: np.ndarray
    neighbours: list[list[tuple[int, int]]]


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """floor(SCALE * x) for the components of all rows, as an array of (part, vector, position)."""
    scaled = np.floor(np.clip(vectors.astype(float), -1e300, 1e300) * SCALE)
    if np.abs(scaled).max(initial=0) < FAST:
        whole = scaled.astype(np.int64)
    else:
        whole = np.array([[min(max(int(x), LEAST), MOST) for x in row] for row in scaled], object)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def codebook(entries: list[list[int]], radii: list[float]) -> Codebook:
    """``radii`` are upper bounds of each ball's radius around its entry."""
    neighbours = []
    for i, entry in enumerate(entries):
        apart = sorted((sum((a - b) ** 2 for a, b in zip(entry, other)), j) for j, other in enumerate(entries) if j != i)
        neighbours.append([(j, d) for d, j in apart if math.sqrt(d) <= 2 * radii[i] * (1 + 1e-9) + 1])
    small = max((abs(x) for entry in entries for x in entry), default=0) < FAST
    return Codebook(np.array(entries, np.int64 if small else object), neighbours)


def _squared(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    away = parts - entry
    return (away * away).sum(axis=1)


def assign(parts: np.ndarray, codes: np.ndarray, book: Codebook) -> tuple[np.ndarray, np.ndarray]:
    """Every part's nearest entry and squared distance, given the balls (``codes``) that the parts are in.

    Of equally near entries, the one with the lower index is chosen.
    """
    new, distances = codes.copy(), np.zeros(len(parts), np.result_type(parts, book.entries))
    for ball, neighbours in enumerate(book.neighbours):
        members = np.flatnonzero(codes == ball)
        if not len(members):
            continue
        own = _squared(parts[members], book.entries[ball])
        best, at, ring = own.copy(), np.full(len(members), ball, codes.dtype), np.arange(len(members))
        for entry, apart in neighbours:
            ring = ring[4 * own[ring] >= apart]  # the others are in the core or in a ring further in
            if not len(ring):
                break
            found = _squared(parts[members[ring]], book.entries[entry])
            nearer = (found < best[ring]) | ((found == best[ring]) & (entry < at[ring]))
            best[ring[nearer]], at[ring[nearer]] = found[nearer], entry
        new[members], distances[members] = at, best
    return new, distances


def _packed(layout: Layout):
    """Vectors in blocks, all in the first ball."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, step := max(1, BLOCK // layout.length)):
                ids, labels, vectors = batch.slice(start, step).columns
                codes = bytes(len(ids) * layout.parts)
                row = [ids.to_pylist()], [labels.to_pylist()], [vectors.flatten().to_numpy().astype(layout.number).tobytes()], [codes], [[]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(row, _BLOCK)], schema=_BLOCK)

    return run


def _assigned(batch: pa.RecordBatch, i: int, layout: Layout, books: list[Codebook]) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The parts of a block's vectors, with their new codes and squared distances."""
    vectors = np.frombuffer(batch.column("vectors")[i].as_py(), layout.number).reshape(-1, layout.length)
    parts = whole_parts(vectors, layout.parts)
    codes = np.frombuffer(batch.column("codes")[i].as_py(), np.uint8).reshape(layout.parts, -1)
    found = [assign(*each) for each in zip(parts, codes, books)]
    return parts, np.stack([codes for codes, _ in found]), [distances for _, distances in found]


def _refined(layout: Layout, books: list[Codebook]):
    """The blocks with new codes, and with each ball's size, radius and sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                parts, codes, distances = _assigned(batch, i, layout, books)
                sums = []
                for part in range(layout.parts):
                    for entry in np.unique(codes[part]).tolist():
                        inside = codes[part] == entry
                        radius = math.sqrt(distances[part][inside].max())
                        total = [int(x) for x in parts[part][inside].sum(axis=0)]
                        sums.append({"part": part, "entry": entry, "n": int(inside.sum()), "radius": radius, "total": total})
                same = batch.slice(i, 1).columns[:3]
                yield pa.RecordBatch.from_arrays([*same, pa.array([codes.tobytes()]), pa.array([sums], _SUMS)], schema=_BLOCK)

    return run


def _coded(layout: Layout, books: list[Codebook]):
    """One row for each vector: id, label, code and error."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                _, codes, distances = _assigned(batch, i, layout, books)
                text, width = codes.T.tobytes().hex(), 2 * layout.parts
                code = [text[j : j + width] for j in range(0, len(text), width)]
                error = [min(int(x), MOST) for x in sum(d.astype(object) for d in distances)]
                ids, labels = (batch.column(name)[i].values for name in ("ids", "labels"))
                yield pa.RecordBatch.from_arrays([ids, labels, pa.array(code), pa.array(error, pa.int64())], ["id", "label", "code", "error"])

    return run


def _moved(blocks: DataFrame, entries: list[list[list[int]]]) -> tuple[list[list[list[int]]], list[list[float]]]:
    """The entries at the middle of their balls, and the radii of the balls around them."""
    sums = blocks.select(F.explode("sums").alias("s")).select("s.part", "s.entry", "s.n", "s.radius", F.posexplode("s.total").alias("at", "total"))
    rows = sums.groupBy("part", "entry", "at").agg(F.sum("n").alias("n"), F.max("radius").alias("radius"), F.sum("total").alias("total")).collect()
    new = [[list(entry) for entry in book] for book in entries]
    radii = [[0.0] * len(book) for book in entries]
    for r in rows:
        new[r.part][r.entry][r.at] = int(r.total) // r.n
        radii[r.part][r.entry] = r.radius
    for part, book in enumerate(entries):
        for i, old in enumerate(book):
            radii[part][i] += math.dist(old, new[part][i])
    return new, radii


def encode_vectors(
    vectors: DataFrame, id_col: str, vector_col: str, label_col: str, parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS
) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 for every vector of whole numbers floor(SCALE * x).

    The codebooks start from the vectors with the smallest ids. ``rounds`` times, all parts go to their nearest entry,
    and entries move to the floor of their parts' mean; then all parts go to their nearest entry once more. ``code`` has
    two hexadecimal digits for each part, ``error`` is the sum of squared distances, and ``label_error`` that of all
    vectors with an equal label (nulls are equal).

    Vectors that are null, empty, can't be cut into equal parts, or hold a null or non-finite component take no part, nor
    do vectors of another length than the one with the smallest id. Rows without an id come last. Repeated rows all count.
    With fewer vectors than entries, each starts an entry. Numbers beyond 64 bits end at the nearest 64-bit number. An
    empty table gives no rows; other columns aren't read.
    """
    spark = vectors.sparkSession
    number = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    vector = F.col(vector_col) if number == "<f4" else F.col(vector_col).cast("array<double>")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), vector.alias("vector"))
    rows = rows.where((F.size("vector") > 0) & (F.size("vector") % parts == 0) & ~odd)
    by_id = F.col("id").asc_nulls_last(), F.col("vector")
    first = rows.orderBy(*by_id).select(F.size("vector")).first()
    if first is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    layout = Layout(first[0], number, parts)
    rows = rows.where(F.size("vector") == layout.length)
    start = np.array([r.vector for r in rows.orderBy(*by_id).select("vector").limit(n_entries).collect()], float)
    entries = [part.tolist() for part in whole_parts(start, parts)]
    books = [codebook(book, [math.inf] * len(book)) for book in entries]
    tables, blocks, before = SavedTables(spark), rows.mapInArrow(_packed(layout), _BLOCK_SQL), None
    for _ in range(rounds):
        blocks = tables.save(blocks.mapInArrow(_refined(layout, books), _BLOCK_SQL))
        if before is not None:
            tables.drop(before)
        before = blocks
        entries, radii = _moved(blocks, entries)
        books = [codebook(*each) for each in zip(entries, radii)]
    coded = tables.save(blocks.mapInArrow(_coded(layout, books), "id long, label string, code string, error long"))
    if before is not None:
        tables.drop(before)
    by_label = coded.groupBy(F.col("label").alias("of")).agg(
        F.least(F.sum(F.col("error").cast("decimal(38,0)")), F.lit(MOST).cast("decimal(38,0)")).cast("long").alias("label_error")
    )
    digest = hashlib.sha256(",".join(str(x) for book in entries for entry in book for x in entry).encode()).hexdigest()
    return coded.join(broadcast_if_small(tables.save(by_label)), F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def embedding_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compress every vector of ``embeddings`` to a code of eight bytes, with its error."""
    return encode_vectors(read_table(spark, base_dir, "embeddings"), "vec_id", "embedding", "label")
