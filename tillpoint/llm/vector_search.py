"""Exact search for the largest inner products, with a pivot table.

Every vector's distances to a few pivots are computed once. By the triangle inequality, the largest difference of a
query's and a candidate's pivot distances is a lower bound of their distance, and with the norms an upper bound of
their inner product. Candidates are evaluated in the order of their bounds, and the search stops, still exact, when
the next bound is below the k-th best score.

Queries and candidates are dealt into blocks of fixed size. Each task searches one block of candidates for one block
of queries and returns k rows a query, so no task sees all of either side.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import saved
from tillpoint.sources.tables import read_table

PIVOTS = 16
CANDIDATE_BLOCK = 1024
QUERY_BLOCK = 1024
STEP = 128
_LONG = np.iinfo(np.int64)


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """floor(scale * x) for every component, or null for a vector that is null or has a null or non-finite component."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(doubles, lambda x: F.floor(x * scale)))


def _pivot_distances(pivots: dict[int, np.ndarray]):
    def run(batches):
        for batch in batches:
            distances = []
            for v in batch["vector"]:
                away = pivots[len(v)] - np.asarray(v, float)
                distances.append(np.sqrt((away * away).sum(axis=1)))
            yield batch.assign(distances=distances)

    return run


def _scores(candidates: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact inner products; sums beyond 64 bits end at the nearest 64-bit number."""
    if np.abs(candidates).max(initial=0) * np.abs(query).max(initial=0) * max(len(query), 1) < 2.0**53:
        return (candidates @ query).astype(np.int64)
    exact = candidates.astype(np.int64).astype(object) @ query.astype(np.int64).astype(object)
    return np.array([min(max(int(x), _LONG.min), _LONG.max) for x in exact], np.int64)


def _search(k: int):
    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(candidates):
            candidates = candidates.sort_values("id")
            ids, vectors = candidates["id"].to_numpy(), np.stack(candidates["vector"]).astype(float)
            table, squares = np.stack(candidates["distances"]), (vectors * vectors).sum(axis=1)
            for query_id, vector, distances in zip(queries["id"], queries["vector"], queries["distances"]):
                q = np.asarray(vector, float)
                away = np.abs(table - distances).max(axis=1) if table.shape[1] else np.zeros(len(ids))
                bound = (squares + q @ q - away * away) / 2
                bound += 1 + 1e-9 * (squares + q @ q)  # for rounding
                order = np.argsort(-bound, kind="stable")
                order = order[ids[order] != query_id]
                best = np.zeros((0, 2), np.int64)
                for i in range(0, len(order), STEP):
                    if len(best) == k and bound[order[i]] < best[-1, 0]:
                        break
                    near = order[i : i + STEP]
                    best = np.concatenate([best, np.stack([_scores(vectors[near], q), ids[near]], axis=1)])
                    best = best[np.lexsort((best[:, 1], ~best[:, 0]))][:k]
                out += [(query_id, vec_id, score) for score, vec_id in best]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"], dtype="int64")

    return run


def top_inner_products(vectors: DataFrame, is_query: Column, id_col: str, vector_col: str, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the ``k`` best other rows for every row that ``is_query`` marks.

    Scores are inner products of the vectors' whole numbers. Equal scores go to the smaller id. Vectors that are null,
    empty or hold a null or non-finite component, and rows without an id, take no part. Vectors are compared with those of
    the same length only. Of rows that share an id, the one with the smallest vector counts. Other columns aren't read;
    fewer than ``k`` candidates give fewer rows.
    """
    rows = (
        vectors.select(F.col(id_col).cast("long").alias("id"), is_query.alias("asks"), whole_numbers(F.col(vector_col)).alias("vector"))
        .where("id is not null and size(vector) > 0")
        .groupBy("id")
        .agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
        .withColumn("length", F.size("vector"))
    )
    rows = saved(rows)
    by_hash = Window.partitionBy("length").orderBy(F.xxhash64("id"), "id")
    chosen = rows.withColumn("n", F.row_number().over(by_hash)).where(F.col("n") <= PIVOTS).select("length", "vector").collect()
    pivots = {n: np.array([r.vector for r in chosen if r.length == n], float) for n in {r.length for r in chosen}}
    # Short pivot lists are filled up, so that all tables have the same width.
    pivots = {n: p[np.arange(PIVOTS) % len(p)] for n, p in pivots.items()}
    table = saved(rows.mapInPandas(_pivot_distances(pivots), "id long, vector array<long>, asks boolean, length int, distances array<double>"))
    n_rows, n_queries = table.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    query_blocks, blocks = n_queries // QUERY_BLOCK + 1, n_rows // CANDIDATE_BLOCK + 1
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["length", "id", "vector", "distances"]
    queries = table.where("asks").select(*columns, deal(query_blocks).alias("q")).select("*", every(blocks).alias("c"))
    candidates = table.select(*columns, deal(blocks).alias("c")).select("*", every(query_blocks).alias("q"))
    found = (
        queries.groupBy("length", "q", "c")
        .cogroup(candidates.groupBy("length", "q", "c"))
        .applyInPandas(_search(k), "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every fiftieth vector of ``embeddings``, the five others with the largest inner product."""
    return top_inner_products(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0, "vec_id", "embedding")
