"""Incremental loading of transaction files into per-account histories.

A store folder holds, for each batch, its quarantine, history, closing
balances and list of loaded files, written once into a fresh attempt folder
and committed by a marker written last (``tillpoint.sources.commits``). A
stopped run resumes at the first uncommitted batch and writes a new attempt
for it; nothing is deleted, and readers only look at committed attempts, so
no file is ever loaded twice.

Rows come from a feed table, where ``row_id`` names and orders them, or straight
from transaction files, where file and position do. A store holds one of the two.
Interest is posted as a batch of its own, so the history and the balances change
together or not at all.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import ledger as L
from tillpoint.operators import transactions as TX
from tillpoint.plans.ranking import number_rows
from tillpoint.session import stored
from tillpoint.sources import commits as C
from tillpoint.sources.transaction_files import read_transaction_files

_TYPES = {
    "account_number": "string", "seq": "bigint", "row_id": "bigint", "src_file": "string", "position": "bigint",
    "ts": "timestamp_ntz", "type": "string", "amount": "double", "balance": "double", "status": "string", "reason": "string",
}


def _schema(columns: list[str]) -> str:
    return ", ".join(f"{c} {_TYPES[c]}" for c in columns)


def _quarantine_columns(key: tuple[str, ...]) -> list[str]:
    return list(dict.fromkeys([*key, "src_file", "account_number", "reason"]))


def committed_batches(spark: SparkSession, store: str) -> int:
    """Number of committed batches (batches are numbered 1, 2, ...)."""
    k = 0
    while C.committed_attempt(spark, store, f"batch={k + 1}") is not None:
        k += 1
    return k


def _part_path(spark: SparkSession, store: str, part: str, k: int) -> str:
    return f"{store}/{part}/batch={k}/attempt={C.committed_attempt(spark, store, f'batch={k}')}"


def _read_committed(spark: SparkSession, store: str, part: str, upto: int) -> DataFrame | None:
    if upto == 0:
        return None
    return spark.read.parquet(*[_part_path(spark, store, part, k) for k in range(1, upto + 1)])


def load_batch(
    spark: SparkSession, feed: DataFrame, accounts: DataFrame, store: str, key: tuple[str, ...] = TX.ROW_KEY, files: DataFrame | None = None
) -> int:
    """Load the files of ``feed`` not loaded yet as the next batch; returns its number.

    ``files`` can name the feed's files (``src_file``) if they are known and load in order of their names. They aren't
    looked up in the feed then.
    """
    done = committed_batches(spark, store)
    k = done + 1
    attempt = C.new_attempt()

    def path(part: str) -> str:
        return f"{store}/{part}/batch={k}/attempt={attempt}"

    loaded = _read_committed(spark, store, "loaded", done)
    fresh = lambda df: df if loaded is None else df.join(loaded.select("src_file"), "src_file", "left_anti")
    batch_feed = fresh(feed)
    file_order = TX.file_load_order(batch_feed if files is None else fresh(files), key).persist()

    checked = TX.with_cleaning(TX.registered_rows(TX.parse_feed_fields(batch_feed), accounts)).persist()
    rejected = checked.where(F.col("reason").isNotNull()).select(*_quarantine_columns(key))
    rejected.write.mode("errorifexists").parquet(path("quarantine"))

    # The closing table also knows where each account's numbering ended.
    before = start = None
    if done:
        before = spark.read.parquet(_part_path(spark, store, "closing", done)).dropDuplicates(["account_number"])
        start = before.select("account_number", "last_seq")
    rows = TX.number_history(TX.history_rows_from(checked, file_order, key), start)
    rows.select(*TX.history_columns(key)).write.mode("errorifexists").parquet(path("history"))

    new_hist = spark.read.parquet(path("history"))
    last = new_hist.groupBy("account_number").agg(
        F.max_by(F.struct("balance", F.col("seq").alias("last_seq")), "seq").alias("_last")
    )
    closing = accounts.select("account_number", "opening_balance")
    if before is None:
        closing = closing.withColumn("_before", F.lit(None).cast("struct<balance: double, last_seq: bigint>"))
    else:  # accounts opened since then have no row in ``before``
        loaded_before = before.where("last_seq is not null").select("account_number", F.struct("balance", "last_seq").alias("_before"))
        closing = closing.join(loaded_before, "account_number", "full")
    newest = F.coalesce("_last", "_before")
    closing = closing.join(last, "account_number", "left").select(
        "account_number",
        F.when(newest.isNotNull(), newest["balance"]).otherwise(F.col("opening_balance")).alias("balance"),
        newest["last_seq"].alias("last_seq"),
    )
    closing.write.mode("errorifexists").parquet(path("closing"))

    file_order.select("src_file").write.mode("errorifexists").parquet(path("loaded"))
    C.commit(spark, store, f"batch={k}", attempt)
    checked.unpersist()
    file_order.unpersist()
    return k


def load_in_batches(spark: SparkSession, feed: DataFrame, accounts: DataFrame, store: str, n_batches: int = 1) -> int:
    """Load the feed's files in ``n_batches`` consecutive ranges of load order.

    Batch boundaries come from approximate quantiles of each file's load
    order, so only ``n_batches`` numbers reach Spark's driver.
    """
    order = TX.file_load_order(feed)
    if n_batches <= 1:
        return load_batch(spark, feed, accounts, store)
    probs = [i / n_batches for i in range(1, n_batches)]
    bounds = order.select(F.percentile_approx("file_order", probs, 10000)).first()[0] or []
    edges = [None, *sorted(set(bounds)), None]
    k = committed_batches(spark, store)
    with_order = feed.join(order, "src_file")
    for lo, hi in zip(edges[:-1], edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("file_order") > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("file_order") <= F.lit(hi))
        k = load_batch(spark, with_order.where(cond).drop("file_order"), accounts, store)
    return k


def load_files(spark: SparkSession, path: str, accounts: DataFrame, store: str, n_batches: int = 1) -> int:
    """Load the CSV and JSON transaction files under ``path`` that aren't loaded yet, in order of their names.

    Records keep their file and position. The files are loaded in ``n_batches`` consecutive groups; each is committed when
    it is complete. After a stop, the same call loads what is missing. Returns the number of committed batches. A file
    with another extension fails the job before anything is loaded.
    """
    done = committed_batches(spark, store)
    loaded = _read_committed(spark, store, "loaded", done)
    records = stored(read_transaction_files(spark, path), "transaction_records")
    names = records.select("src_file").distinct()
    if loaded is not None:
        names = names.join(loaded.select("src_file"), "src_file", "left_anti")
    numbered = number_rows(names, ["src_file"], name="n")
    n = numbered.count()
    ends = sorted({n * k // n_batches for k in range(1, n_batches + 1)} - {0})
    last = sorted(r.src_file for r in numbered.where(F.col("n").isin(ends)).collect())
    for before, end in zip([None, *last], last):
        in_group = F.col("src_file") <= end
        if before is not None:
            in_group &= F.col("src_file") > before
        done = load_batch(spark, records.where(in_group), accounts, store, TX.FILE_KEY, numbered.select("src_file").where(in_group))
    return done


def post_interest(spark: SparkSession, accounts: DataFrame, store: str, rate: float, at: datetime, key: tuple[str, ...] = TX.ROW_KEY) -> DataFrame:
    """Post interest on every savings account's current balance; returns the interest rows.

    The rows are appended to the history after each account's last one, and the closing balances include them. Posting
    again for the same time changes nothing and returns the same rows, so a stopped job can be repeated. ``rate`` is in
    per cent and not prorated; accounts whose interest is zero get no row. Interest comes from no file, so the columns
    that name a loaded row are null.
    """
    posting = f"interest {at.replace(tzinfo=None).isoformat()}"
    done = committed_batches(spark, store)
    for k in range(done, 0, -1):
        if spark.read.parquet(_part_path(spark, store, "loaded", k)).where(F.col("src_file") == posting).count():
            return spark.read.parquet(_part_path(spark, store, "history", k))
    attempt = C.new_attempt()

    def write(df: DataFrame, part: str) -> DataFrame:
        path = f"{store}/{part}/batch={done + 1}/attempt={attempt}"
        df.write.mode("errorifexists").parquet(path)
        return spark.read.parquet(path)

    known = accounts.select("account_number", "account_type", "opening_balance")
    if done:
        known = known.join(read_closing(spark, store), "account_number", "left")
    else:
        known = known.selectExpr("*", "cast(null as double) as balance", "cast(null as bigint) as last_seq")
    current = known.withColumn("balance", F.when(F.col("last_seq").isNull(), F.col("opening_balance")).otherwise(F.col("balance")))
    posted = L.apply_interest(current, rate, at, balance_col="balance").join(current.select("account_number", "last_seq"), "account_number")
    posted = posted.withColumn("seq", F.coalesce("last_seq", F.lit(0)) + 1).withColumns({c: F.lit(None).cast(_TYPES[c]) for c in key})
    history = write(posted.select(*TX.history_columns(key)), "history")
    new = history.select("account_number", F.struct("balance", F.col("seq").alias("last_seq")).alias("new"))
    latest = lambda name: F.when(F.col("new").isNotNull(), F.col("new")[name]).otherwise(F.col(name)).alias(name)
    write(current.join(new, "account_number", "left").select("account_number", latest("balance"), latest("last_seq")), "closing")
    write(spark.createDataFrame([], _schema(_quarantine_columns(key))), "quarantine")
    write(spark.createDataFrame([(posting,)], "src_file string"), "loaded")
    C.commit(spark, store, f"batch={done + 1}", attempt)
    return history


def read_history(spark: SparkSession, store: str, key: tuple[str, ...] = TX.ROW_KEY) -> DataFrame:
    h = _read_committed(spark, store, "history", committed_batches(spark, store))
    if h is None:
        return spark.createDataFrame([], _schema(TX.history_columns(key)))
    return h.select(*TX.history_columns(key))


def read_closing(spark: SparkSession, store: str) -> DataFrame:
    """Every account's balance after the last batch, and the ``last_seq`` of its history (null if it has none)."""
    return spark.read.parquet(_part_path(spark, store, "closing", committed_batches(spark, store)))


def read_quarantine(spark: SparkSession, store: str) -> DataFrame:
    return _read_committed(spark, store, "quarantine", committed_batches(spark, store))
