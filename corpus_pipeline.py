"""From raw documents to training tokens: filter, de-duplicate, mix and encode.

Each stage is a function of (spark, docs, sf_dir). It works on all documents that the stage before it kept, and its
decisions take effect: what it returns, written as Parquet, is what the next stage reads. All stages but the last
return the columns of ``documents``.

Rows without an id and rows that share one are documents like any other. Null texts count as empty. Repeated rows are
copies, of which one stays. Of ties, one row is chosen. A table without rows gives a result without rows.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.byte_pairs import RANKS_FILE, encode_texts
from tillpoint.llm.exact_copies import exact_copies
from tillpoint.llm.near_copies import near_copies
from tillpoint.llm.quality import THRESHOLD, fit_on_labels, text_statistics
from tillpoint.llm.source_mixing import mix_sources
from tillpoint.session import shared_dir, stored
from tillpoint.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, fitted on the labelled ones, rejects."""
    labels = read_table(spark, sf_dir, "labels")
    model = fit_on_labels(docs.select("doc_id", text_statistics("text").alias("statistics")), labels)
    return docs.where(model.score(text_statistics("text")) >= THRESHOLD)


def _without_copies(docs: DataFrame, find_copies: Callable[..., DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``find_copies`` keeps. Rows are numbered for it, as ids can be missing or repeated.

    The numbers are written with the rows, because a later scan could number them differently.
    """
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_documents")
    copies = find_copies(rows, id_col="_row").where(~F.col("kept")).select("_row")
    return rows.join(copies, "_row", "left_anti").select(*docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text."""
    return _without_copies(docs, exact_copies)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicate texts."""
    return _without_copies(docs, near_copies)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words."""
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and token_ids (little-endian unsigned 32-bit integers) of every document in the mix."""
    tokens = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))
    return tokens.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality filter", keep_good_documents),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_to_targets),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is a new Parquet folder under the shared folder."""
    folder = f"{shared_dir(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
