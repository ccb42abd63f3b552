"""Account ledger: applications, numbering, command replay and derived views.

The replay is a fold: whether a withdrawal succeeds depends on which earlier
ones did, so no window or running sum can express it. Commands are
hash-partitioned by account and sorted by ``seq`` inside each partition, and
one ``mapInPandas`` pass walks the sorted rows carrying the current
account's balance from one Arrow batch to the next. Memory stays bounded by
the batch size however many commands an account has. The same transition
function drives the streaming replay.
"""

from __future__ import annotations

from datetime import datetime
import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.plans.ranking import number_rows

# Holder names: two capitalised Latin or Cyrillic words separated by one blank.
HOLDER_PATTERN = r"^[A-ZА-ЯЁ][a-zа-яё]+ [A-ZА-ЯЁ][a-zа-яё]+\z"
ACCOUNT_TYPES = ["checking", "savings"]
COMMAND_TYPES = ["deposit", "withdraw", "interest"]
SAVINGS_WITHDRAW_SHARE = 0.5

HISTORY_SCHEMA = (
    "account_number string, seq bigint, ts timestamp_ntz, type string, amount double, "
    "balance double, status string, reason string, step int"
)
LEDGER_COLUMNS = ["account_number", "seq", "ts", "type", "amount", "balance", "status", "reason"]


# ------------------------------------------------------------- applications


def validate_accounts(applications: DataFrame) -> DataFrame:
    """Each application with ``reason``: the first failed check, null when valid."""
    balance = F.coalesce(F.col("opening_balance"), F.lit(0.0))
    reason = (
        F.when(balance < 0, F.lit("negative_balance"))
        .when(F.col("holder").isNull() | ~F.col("holder").rlike(HOLDER_PATTERN), F.lit("bad_holder"))
        .when(F.col("account_type").isNull() | ~F.col("account_type").isin(*ACCOUNT_TYPES), F.lit("bad_account_type"))
    )
    return applications.select("app_id", "holder", "account_type", "opening_balance", reason.alias("reason"))


def assign_account_numbers(valid: DataFrame, start: int = 1000, prefix: str = "ACC-") -> DataFrame:
    """Gap-free numbers ``ACC-1001``, ``ACC-1002``, ... in ``app_id`` order.

    Numbering is distributed (range partitions plus broadcast offsets), not
    a single-task window. Numbers past 9999 simply get more digits.
    """
    numbered = number_rows(valid, ["app_id"], name="_n")
    return numbered.select(
        F.concat(F.lit(prefix), (F.col("_n") + F.lit(start)).cast("string")).alias("account_number"),
        "app_id", "holder", "account_type",
        F.coalesce(F.col("opening_balance"), F.lit(0.0)).alias("opening_balance"),
    )


# --------------------------------------------------------------- transition


def apply_command(balance, account_type, ctype, amount, rate):
    """One command against balance ``balance`` (None for an unknown account).

    Returns ``(new_balance, status, reason, amount_out)``, or None when the
    command leaves no history row (interest that comes to exactly zero).
    """
    if balance is None:
        return balance, "rejected", "unknown_account", amount
    if ctype not in ("deposit", "withdraw", "interest"):
        return balance, "rejected", "unknown_type", amount
    if ctype in ("deposit", "withdraw") and (amount is None or not amount > 0):
        return balance, "rejected", "bad_amount", amount
    if ctype == "interest" and account_type != "savings":
        return balance, "rejected", "interest_on_checking", amount
    if ctype == "interest" and rate is None:
        return balance, "rejected", "missing_rate", amount
    if ctype == "deposit":
        return balance + amount, "success", None, amount
    if ctype == "withdraw":
        limit = balance if account_type == "checking" else SAVINGS_WITHDRAW_SHARE * balance
        if amount > limit:
            return balance, "fail", None, amount
        return balance - amount, "success", None, amount
    interest = balance * rate / 100
    if interest == 0:
        return None
    return balance + interest, "success", None, interest


def _num(x):
    if x is None:
        return None
    try:
        if isinstance(x, float) and math.isnan(x):
            return None
    except TypeError:
        return None
    return float(x)


def _str(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else x


def replay_sorted_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Fold over rows sorted by (account_number, seq, command_id).

    Exact copies (same command_id) are adjacent after the sort and are
    applied once. State crosses batch boundaries.
    """
    cur = object()
    balance = None
    acct_type = None
    last_cmd = None
    step = 0
    for pdf in batches:
        out = {k: [] for k in ("account_number", "seq", "ts", "type", "amount", "balance", "status", "reason", "step")}
        accs = pdf["account_number"].tolist()
        seqs = pdf["seq"].tolist()
        tss = pdf["ts"].tolist()
        types = pdf["type"].tolist()
        amounts = pdf["amount"].tolist()
        rates = pdf["rate"].tolist()
        cmds = pdf["command_id"].tolist()
        kinds = pdf["account_type"].tolist()
        openings = pdf["opening_balance"].tolist()
        for i in range(len(accs)):
            if accs[i] != cur:
                cur = accs[i]
                acct_type = _str(kinds[i])
                balance = _num(openings[i]) if acct_type is not None else None
                last_cmd = None
                step = 0
            if cmds[i] == last_cmd:
                continue
            last_cmd = cmds[i]
            res = apply_command(balance, acct_type, _str(types[i]), _num(amounts[i]), _num(rates[i]))
            if res is None:
                continue
            balance, status, reason, amount_out = res
            if status != "rejected":
                step += 1
            out["account_number"].append(cur)
            out["seq"].append(seqs[i])
            out["ts"].append(tss[i])
            out["type"].append(_str(types[i]))
            out["amount"].append(amount_out)
            out["balance"].append(balance)
            out["status"].append(status)
            out["reason"].append(reason)
            out["step"].append(step if status != "rejected" else None)
        frame = pd.DataFrame(out)
        frame["seq"] = frame["seq"].astype("int64")
        frame["amount"] = frame["amount"].astype("float64")
        frame["balance"] = frame["balance"].astype("float64")
        frame["step"] = frame["step"].astype("Int32")
        yield frame


def commands_with_accounts(accounts: DataFrame, commands: DataFrame) -> DataFrame:
    """Commands with the opening balance and type of their account (null if unknown)."""
    register = accounts.select("account_number", "account_type", "opening_balance")
    return commands.select(
        "command_id", "account_number", "seq", "ts", "type", "amount", "rate"
    ).join(register, "account_number", "left")


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command: redelivered copies are exact, so a hash ``distinct``
    over all columns removes them. It is combined map-side before any shuffle,
    so even a very large group of copies never reaches one task whole."""
    return commands.select(
        "command_id", "account_number", "seq", "ts", "type", "amount", "rate"
    ).distinct()


def replay_history(accounts: DataFrame, commands: DataFrame, partitions: int | None = None) -> DataFrame:
    """Full replay output including the internal ``step`` (success/fail rows only)."""
    spark = commands.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        commands_with_accounts(accounts, distinct_commands(commands))
        .repartition(n, "account_number")
        .sortWithinPartitions("account_number", "seq", "command_id")
    )
    return ordered.mapInPandas(replay_sorted_batches, HISTORY_SCHEMA)


def replay_ledger(accounts: DataFrame, commands: DataFrame) -> DataFrame:
    """One history row per command (zero interest excepted), with status and reason."""
    return replay_history(accounts, commands).select(*LEDGER_COLUMNS)


def applied(history: DataFrame) -> DataFrame:
    """Replayed rows with status success or fail."""
    return history.where(F.col("status").isin("success", "fail"))


def balance_series(history: DataFrame) -> DataFrame:
    """Balance after each applied operation with a dense per-account step."""
    return applied(history).select(
        "account_number", F.col("step").cast("int").alias("step"), "seq", "ts", "balance"
    )


def top_transactions(history: DataFrame, n: int = 5) -> DataFrame:
    """Per account the ``n`` largest applied operations by absolute amount.

    Ties: newer first, then smaller seq. Spark limits each window group
    before the shuffle, so a busy account sends only ``n`` rows per task.
    """
    if not isinstance(n, int) or n < 1:
        raise ValueError("n must be a positive integer")
    w = Window.partitionBy("account_number").orderBy(F.desc(F.abs("amount")), F.desc("ts"), F.asc("seq"))
    return (
        applied(history)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("account_number", "rank", "seq", "ts", "type", "amount", "status")
    )


def failed_withdrawals_by_account(history: DataFrame) -> DataFrame:
    """Attempted and failed withdrawals and the amount refused, per account."""
    w = applied(history).where(F.col("type") == F.lit("withdraw"))
    failed = F.col("status") == F.lit("fail")
    return w.groupBy("account_number").agg(
        F.count(F.lit(1)).alias("withdrawals"),
        F.count(F.when(failed, F.lit(1))).alias("failed"),
        F.coalesce(F.sum(F.when(failed, F.col("amount"))), F.lit(0.0)).alias("failed_amount"),
    )


def daily_closing_balances(history: DataFrame) -> DataFrame:
    """End-of-day balance per account and calendar day with an applied operation."""
    return (
        applied(history)
        .withColumn("day", F.to_date("ts"))
        .groupBy("account_number", "day")
        .agg(F.max_by("balance", "seq").alias("balance"))
    )


def apply_interest(
    accounts: DataFrame, rate: float, at: datetime | str, strict_rate: bool = False, balance_col: str = "opening_balance"
) -> DataFrame:
    """Post interest at one rate and time to every savings account.

    ``i = b * rate / 100``; zero interest posts nothing and checking
    accounts are skipped. With ``strict_rate`` a rate <= 0 is refused.
    ``balance_col`` names the balance to use, such as the one that
    ``closing_balances`` returns. ``at`` is posted as it reads, in any time zone.
    """
    if strict_rate and not rate > 0:
        raise ValueError("rate must be positive")
    b = F.col(balance_col)
    i = b * F.lit(float(rate)) / F.lit(100)
    return (
        accounts.where(F.col("account_type") == F.lit("savings"))
        .select("account_number", i.alias("amount"), (b + i).alias("balance"))
        .where(F.col("amount") != 0)
        .select(
            "account_number",
            F.lit(at.replace(tzinfo=None).isoformat() if isinstance(at, datetime) else at).cast("timestamp_ntz").alias("ts"),
            F.lit("interest").alias("type"),
            "amount", "balance",
            F.lit("success").alias("status"),
        )
    )


def monthly_account_statement(history: DataFrame) -> DataFrame:
    """Per account and calendar month of ``ts``: money in and out and the closing balance.

    Over applied rows: ``operations`` (success or fail rows), ``deposits``,
    ``withdrawals`` and ``interest`` (sums of successful amounts, 0 when
    none), ``failed_withdrawals`` and ``closing_balance`` (the balance after
    the month's row with the largest seq). One partial-then-final aggregate.
    """
    ok = F.col("status") == F.lit("success")

    def total(kind: str) -> Column:
        return F.coalesce(F.sum(F.when(ok & (F.col("type") == F.lit(kind)), F.col("amount"))), F.lit(0.0))

    return (
        applied(history)
        .withColumn("month", F.trunc(F.to_date("ts"), "month"))
        .groupBy("account_number", "month")
        .agg(
            F.count(F.lit(1)).alias("operations"),
            total("deposit").alias("deposits"),
            total("withdraw").alias("withdrawals"),
            total("interest").alias("interest"),
            F.count(F.when(F.col("status") == F.lit("fail"), 1)).alias("failed_withdrawals"),
            F.max_by("balance", "seq").alias("closing_balance"),
        )
    )
