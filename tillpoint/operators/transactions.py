"""Transaction files: registration, cleaning, rejection reasons and history loading.

Feed rows are all text. A row is *registered* when its account number equals
a row of the account register exactly; the account type always comes from
the register. The cleaner applies its rules in a fixed order in one
``CASE WHEN`` chain, so the first broken rule is the reason and rows with no
reason are kept: cleaned and rejected rows split the registered rows exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions.dates import parse_timestamp, parse_transaction_timestamp
from tillpoint.functions.text import parse_decimal, ustrip
from tillpoint.plans.ranking import number_rows, number_within_groups

FEED_FIELDS = [
    "account_number", "account_type", "date", "operation", "amount",
    "balance_after", "balance", "status",
]

REASONS = [
    "missing_operation", "operation_not_allowed", "missing_amount", "bad_amount",
    "negative_amount", "bad_date", "missing_balance", "bad_balance",
]

#: What names a row of a feed table, and a record of transaction files. The last column orders rows of equal time.
ROW_KEY = ("row_id",)
FILE_KEY = ("src_file", "position")


def history_columns(key: tuple[str, ...] = ROW_KEY) -> list[str]:
    return ["account_number", "seq", *key, "ts", "type", "amount", "balance", "status"]


HISTORY_COLUMNS = history_columns()


def _blank(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def registered_rows(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Feed rows of registered accounts, with ``account_type`` from the register.

    The feed's own type is kept as ``file_account_type``.
    """
    register = accounts.select("account_number", F.col("account_type").alias("_reg_type"))
    return (
        feed.withColumnRenamed("account_type", "file_account_type")
        .join(register, "account_number", "inner")
        .withColumnRenamed("_reg_type", "account_type")
    )


def transactions_for_accounts(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    return registered_rows(feed, accounts).select(
        "row_id", "account_number", "account_type", "file_account_type"
    )


def normalize_timestamps(feed: DataFrame, col: str = "date", formats: Sequence[str] | None = None) -> DataFrame:
    """``row_id``, the text, its timestamp and the number of the format that fitted.

    ``formats`` are tried in order (see :func:`tillpoint.functions.dates.parse_timestamp`); by default those of
    transaction files.
    """
    parsed = parse_transaction_timestamp(F.col(col)) if formats is None else parse_timestamp(col, formats)
    return feed.select(
        "row_id", F.col(col).alias("date"), parsed["ts"].alias("ts"),
        parsed["matched_format"].alias("matched_format"),
    )


def parse_feed_fields(feed: DataFrame) -> DataFrame:
    """Parse everything the cleaner needs that does not depend on the register.

    Adds ``_op`` (stripped operation), ``_ts``, ``_amount_num`` (null unless a
    finite decimal), ``_b`` (``balance_after``, or ``balance`` where that is
    null) and ``_b_num``. Computing these once, before the join to the
    register, keeps the text parsing out of the join condition that the
    optimizer builds from the rule chain.
    """
    b = F.coalesce(F.col("balance_after"), F.col("balance"))
    return feed.select(
        "*",
        ustrip(F.col("operation")).alias("_op"),
        parse_transaction_timestamp(F.col("date"))["ts"].alias("_ts"),
        parse_decimal(F.col("amount")).alias("_amount_num"),
        b.alias("_b"),
        parse_decimal(b).alias("_b_num"),
    )


def with_cleaning(rows: DataFrame) -> DataFrame:
    """Add ``reason`` (null when kept) and the typed ``ts``, ``type``, ``amount_num``, ``balance_num``.

    Expects rows from :func:`parse_feed_fields` with ``account_type`` from the register.
    """
    op = F.col("operation")
    allowed = F.col("_op").isin("deposit", "withdraw") | (
        (F.col("_op") == F.lit("interest")) & (F.col("account_type") == F.lit("savings"))
    )
    reason = (
        F.when(_blank(op), F.lit("missing_operation"))
        .when(~F.coalesce(allowed, F.lit(False)), F.lit("operation_not_allowed"))
        .when(_blank(F.col("amount")), F.lit("missing_amount"))
        .when(F.col("_amount_num").isNull(), F.lit("bad_amount"))
        .when(F.col("_amount_num") < 0, F.lit("negative_amount"))
        .when(F.col("_ts").isNull(), F.lit("bad_date"))
        .when(_blank(F.col("_b")), F.lit("missing_balance"))
        .when(F.col("_b_num").isNull(), F.lit("bad_balance"))
    )
    return rows.select(
        "*",
        reason.alias("reason"),
        F.col("_ts").alias("ts"),
        F.col("_op").alias("type"),
        F.col("_amount_num").alias("amount_num"),
        F.col("_b_num").alias("balance_num"),
    ).drop("_op", "_ts", "_amount_num", "_b", "_b_num")


def clean_transactions(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registered rows passing every rule, typed. Duplicates stay."""
    return (
        with_cleaning(registered_rows(parse_feed_fields(feed), accounts))
        .where(F.col("reason").isNull())
        .select(
            "row_id", "account_number", "account_type", "ts", "type",
            F.col("amount_num").alias("amount"), F.col("balance_num").alias("balance"), "status",
        )
    )


def repeated_transactions(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned transactions that the feed delivers more than once, which a loader would book again each time.

    One row per group with equal account, time, type, amount, balance and status: ``first_row_id``, these values,
    ``copies`` and the number of ``files`` they come from.
    """
    return (
        with_cleaning(registered_rows(parse_feed_fields(feed), accounts))
        .where(F.col("reason").isNull())
        .groupBy("account_number", "ts", "type", F.col("amount_num").alias("amount"), F.col("balance_num").alias("balance"), "status")
        .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"), F.count_distinct("src_file").alias("files"))
        .where("copies > 1")
        .select("first_row_id", "account_number", "ts", "type", "amount", "balance", "status", "copies", "files")
    )


def rejected_transactions(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Registered rows the cleaner drops, with the first rule each broke."""
    return (
        with_cleaning(registered_rows(parse_feed_fields(feed), accounts))
        .where(F.col("reason").isNotNull())
        .select("row_id", "account_number", "reason")
    )


def feed_rejection_summary(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows per file and outcome: ``kept``, ``unknown_account`` or a rejection reason."""
    register = accounts.select("account_number", F.col("account_type").alias("_reg_type"), F.lit(True).alias("_known"))
    joined = (
        parse_feed_fields(feed).withColumnRenamed("account_type", "file_account_type")
        .join(register, "account_number", "left")
        .withColumnRenamed("_reg_type", "account_type")
    )
    cleaned = with_cleaning(joined)
    outcome = (
        F.when(F.col("_known").isNull(), F.lit("unknown_account"))
        .when(F.col("reason").isNotNull(), F.col("reason"))
        .otherwise(F.lit("kept"))
    )
    return cleaned.groupBy("src_file", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))


def distinct_accounts(feed: DataFrame) -> DataFrame:
    """Account numbers in order of first appearance: ``first_row_id`` and ``position``."""
    firsts = (
        feed.where(F.col("account_number").isNotNull())
        .groupBy("account_number")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return number_rows(firsts, ["first_row_id"], name="position").select(
        "account_number", "first_row_id", "position"
    )


# ------------------------------------------------------------ history loading


def file_load_order(feed: DataFrame, key: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """``src_file`` -> ``file_order``: its smallest ``row_id``, or its name for records of files; files load in this order."""
    return feed.groupBy("src_file").agg(F.min("row_id" if key == ROW_KEY else "src_file").alias("file_order"))


def history_rows(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cleaned rows with the sortable load order ``(file_order, ts, row_id)``."""
    checked = with_cleaning(registered_rows(parse_feed_fields(feed), accounts))
    return history_rows_from(checked, file_load_order(feed))


def history_rows_from(checked: DataFrame, file_order: DataFrame, key: tuple[str, ...] = ROW_KEY) -> DataFrame:
    """History rows from already checked rows and each file's load order."""
    cleaned = checked.where(F.col("reason").isNull())
    return cleaned.join(file_order, "src_file").select(
        "account_number", *key, "ts", "type",
        F.col("amount_num").alias("amount"), F.col("balance_num").alias("balance"), "status",
        F.struct("file_order", "ts", key[-1]).alias("load_order"),
    )


def number_history(rows: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """Add ``seq`` 1, 2, ... per account in load order, after ``start`` (``account_number, last_seq``).

    Numbering splits a busy account across tasks (see ``number_within_groups``).
    """
    out = number_within_groups(rows, ["account_number"], ["load_order"], name="seq").withColumn(
        "seq", F.col("seq").cast("bigint")
    )
    if start is not None:
        out = out.join(start, "account_number", "left").withColumn(
            "seq", F.col("seq") + F.coalesce(F.col("last_seq"), F.lit(0))
        ).drop("last_seq")
    return out


def load_account_history(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """The per-account history of every cleaned row, numbered in load order."""
    return number_history(history_rows(feed, accounts)).select(*HISTORY_COLUMNS)


def closing_balances(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance on each account's last history row, or its opening balance.

    The last row is found with a partial-then-final ``max_by`` aggregate, so
    a busy account is combined map-side instead of sorted in one task.
    """
    last = history_rows(feed, accounts).groupBy("account_number").agg(
        F.max_by("balance", "load_order").alias("_last"), F.lit(True).alias("_has")
    )
    return accounts.join(last, "account_number", "left").select(
        "account_number",
        F.when(F.col("_has"), F.col("_last")).otherwise(F.col("opening_balance")).alias("balance"),
    )


def stated_balance_breaks(history: DataFrame, accounts: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Operations of a loaded history whose stated balance doesn't follow from the one before it.

    The balance before is the stated one of the account's previous row, or its opening balance. ``deposit`` and
    ``interest`` add the amount, ``withdraw`` takes it, and a row with status ``fail`` changes nothing. The loader copies
    balances unchecked, so one wrong balance can give two rows: its own and the next.
    """
    before = history.select("account_number", (F.col("seq") + 1).alias("seq"), F.col("balance").alias("_before"), F.lit(True).alias("_has"))
    opening = accounts.select("account_number", "opening_balance")
    rows = history.join(before, ["account_number", "seq"], "left").join(opening, "account_number")
    change = F.when(F.col("type") == "withdraw", -F.col("amount")).otherwise(F.col("amount"))
    failed = F.coalesce(F.col("status") == "fail", F.lit(False))
    expected = F.when(F.col("_has"), F.col("_before")).otherwise(F.col("opening_balance")) + F.when(failed, 0.0).otherwise(change)
    return (
        rows.withColumn("expected_balance", expected)
        .withColumn("difference", F.col("balance") - F.col("expected_balance"))
        .where(F.abs("difference") > tolerance)
        .select("account_number", "seq", "row_id", "ts", "type", "amount", "status", "expected_balance", "balance", "difference")
    )


def top_loaded_transactions(feed: DataFrame, accounts: DataFrame, n: int = 5) -> DataFrame:
    """Per account, its ``n`` history rows with the largest absolute amount."""
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    hist = load_account_history(feed, accounts)
    w = Window.partitionBy("account_number").orderBy(
        F.desc(F.abs("amount")), F.desc("ts"), F.asc("seq")
    )
    return (
        hist.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("account_number", "rank", "seq", "row_id", "ts", "type", "amount", "status")
    )


def feed_accounts_as_checking(feed: DataFrame, opening_balance: float = 100.0) -> DataFrame:
    """Every distinct account number in the feed, opened as checking."""
    return (
        feed.where(F.col("account_number").isNotNull())
        .select("account_number")
        .distinct()
        .select(
            "account_number",
            F.lit("checking").alias("account_type"),
            F.lit(float(opening_balance)).alias("opening_balance"),
        )
    )
