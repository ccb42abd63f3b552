"""Secret scans over every version of a history, with a ledger of the blobs that were scanned before.

A version's text is named by its SHA-256, so a text that occurs under many paths or in many versions is one blob.
The ledger holds, for each blob and rule version, the spans found. A scan reads only pairs of blob and rule version
that the ledger lacks, adds them to it, and joins the spans back to every path.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.llm.storage import saved
from tillpoint.sources.tables import read_table


class Rule(NamedTuple):
    """A kind of secret. Matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule(
        "assign",
        1,
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("pem", 1, r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("jwt", 1, r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
_SPANS = "array<struct<start:int,end:int>>"


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches of ``rule`` in ``text`` as structs of start and end (exclusive), in characters.

    The text between matches comes from splitting on the same pattern, so adding up lengths gives the positions.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("before"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def add(seen: Column, part: Column) -> Column:
        begin = seen["at"] + F.length(part["before"])
        end = begin + F.length(part["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        keep = F.length(part["value"]) >= rule.least  # null for the text after the last match
        return F.struct(end.alias("at"), F.when(keep, F.concat(seen["spans"], span)).otherwise(seen["spans"]).alias("spans"))

    return F.when(text.rlike(rule.pattern), F.aggregate(found, start, add)["spans"]).otherwise(F.array().cast(_SPANS))


def scan_blobs(versions: DataFrame, text_col: str, rules: Sequence[Rule], ledger: DataFrame | None = None) -> DataFrame:
    """The ledger after a scan of ``versions``: blob, kind, version, spans; one row per blob and rule version.

    Blobs already in ``ledger`` are read for new rule versions only. Copies are combined before the shuffle.
    """
    blobs = (
        versions.select(F.coalesce(F.col(text_col), F.lit("")).alias("text")).distinct().withColumn("blob", F.sha2("text", 256))
    )
    names = [f"{r.kind}:{r.version}" for r in rules]
    if ledger is None:
        unseen = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set(F.concat_ws(":", "kind", "version")).alias("seen"))
        unseen = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
    results = [
        F.when(
            ~F.array_contains("seen", name),
            F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"), spans(F.col("text"), r).alias("spans")),
        )
        for name, r in zip(names, rules)
    ]
    scanned = (
        unseen.select("blob", F.array_compact(F.array(*results)).alias("results"))
        .select("blob", F.explode("results").alias("result"))
        .select("blob", "result.*")
    )
    return saved(scanned if ledger is None else ledger.select(*scanned.columns).unionByName(scanned))


def scan_history(
    versions: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    ledger: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Findings of every version and the new ledger.

    The findings have one row per row of ``versions``: its id, ``blob`` and ``found``, an array of structs of start,
    rule (position in ``rules``), kind and end, in that order. Null texts count as empty and have no findings.
    Repeated rows each get a row. Other columns of ``versions`` are not read.
    """
    new_ledger = scan_blobs(versions, text_col, rules, ledger)
    rank = F.coalesce(*[F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), i) for i, r in enumerate(rules)])
    found = saved(
        new_ledger.withColumn("rule", rank)
        .where(F.col("rule").isNotNull() & (F.size("spans") > 0))
        .select("blob", "kind", "rule", F.explode("spans").alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_list(F.struct("span.start", "rule", "kind", "span.end"))).alias("found"))
    )
    paths = versions.select(id_col, F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256).alias("blob"))
    empty = F.array().cast("array<struct<start:int,rule:int,kind:string,end:int>>")
    joined = paths.join(found, "blob", "left")
    return joined.select(id_col, "blob", F.coalesce("found", empty).alias("found")), new_ledger


def _as_text(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan every text of ``documents`` for secrets: counts per base kind, a digest of the base spans, and all spans."""
    findings, _ = scan_history(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long")
    base = F.filter("found", lambda x: x["rule"] < len(BASE_RULES))
    return findings.select(
        "doc_id",
        *[count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES],
        F.sha2(_as_text(base), 256).alias("base_sha256"),
        _as_text(F.col("found")).alias("spans"),
    )
