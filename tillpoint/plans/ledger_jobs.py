"""Account and transaction jobs over the register, applications, commands and feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillpoint.operators import ledger as L
from tillpoint.operators import transactions as TX
from tillpoint.operators.tables import preview_table as preview
from tillpoint.plans import history_loader as HL
from tillpoint.session import new_output_dir
from tillpoint.sources.tables import read_table

INTEREST_RATE = 5.0
INTEREST_AT = dt.datetime(2025, 1, 1, 0, 0, 0)
AFTER_FEED = dt.datetime(2025, 10, 1, 0, 0, 0)


def _feed(spark, base_dir):
    return read_table(spark, base_dir, "transaction_feed")


def _accounts(spark, base_dir):
    return read_table(spark, base_dir, "accounts")


def validate_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.validate_accounts(read_table(spark, base_dir, "account_applications"))


def open_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate applications, quarantine rejects, number and write the valid ones."""
    out = new_output_dir(spark, "open_accounts")
    screened = L.validate_accounts(read_table(spark, base_dir, "account_applications"))
    screened.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{out}/rejected")
    valid = screened.where(F.col("reason").isNull()).drop("reason")
    L.assign_account_numbers(valid).write.mode("errorifexists").parquet(f"{out}/accounts")
    return spark.read.parquet(f"{out}/accounts")


def transactions_for_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.transactions_for_accounts(_feed(spark, base_dir), _accounts(spark, base_dir))


def distinct_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.distinct_accounts(_feed(spark, base_dir))


def normalize_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.normalize_timestamps(_feed(spark, base_dir))


def clean_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.clean_transactions(_feed(spark, base_dir), _accounts(spark, base_dir))


def repeated_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.repeated_transactions(_feed(spark, base_dir), _accounts(spark, base_dir))


def rejected_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.rejected_transactions(_feed(spark, base_dir), _accounts(spark, base_dir))


def feed_rejection_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.feed_rejection_summary(_feed(spark, base_dir), _accounts(spark, base_dir))


def load_account_history(spark: SparkSession, base_dir: str, n_batches: int = 2, store: str | None = None) -> DataFrame:
    """Load the feed in consecutive batches into a history store and return the history.

    With the ``store`` of a run that stopped, files that it had loaded are not loaded again.
    """
    store = store or new_output_dir(spark, "load_account_history")
    HL.load_in_batches(spark, _feed(spark, base_dir), _accounts(spark, base_dir), store, n_batches)
    return HL.read_history(spark, store)


def load_history_from_files(
    spark: SparkSession, base_dir: str, files: str, n_batches: int = 2, store: str | None = None
) -> DataFrame:
    """Load the transaction files under ``files`` into a history store and return the history.

    With the ``store`` of a run that stopped, files that it had loaded are not loaded again.
    """
    store = store or new_output_dir(spark, "load_history_from_files")
    HL.load_files(spark, files, _accounts(spark, base_dir), store, n_batches)
    return HL.read_history(spark, store, TX.FILE_KEY)


def post_interest_to_history(
    spark: SparkSession, base_dir: str, rate: float = INTEREST_RATE, at: dt.datetime = AFTER_FEED, store: str | None = None
) -> DataFrame:
    """Load the feed, then post interest on every savings account's balance; returns the interest rows.

    With the ``store`` of an earlier run, only what is missing there is loaded and posted.
    """
    store, accounts = store or new_output_dir(spark, "post_interest_to_history"), _accounts(spark, base_dir)
    if HL.committed_batches(spark, store) == 0:
        HL.load_batch(spark, _feed(spark, base_dir), accounts, store)
    return HL.post_interest(spark, accounts, store, rate, at).drop("row_id")


def stated_balance_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded operations whose stated balance doesn't follow from the balance before."""
    return TX.stated_balance_breaks(load_account_history(spark, base_dir, n_batches=1), _accounts(spark, base_dir))


def closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.closing_balances(_feed(spark, base_dir), _accounts(spark, base_dir))


def top_loaded_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return TX.top_loaded_transactions(_feed(spark, base_dir), _accounts(spark, base_dir), 5)


def feed_history_as_checking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open every feed account as checking with 100, load its history, write closing balances."""
    feed = _feed(spark, base_dir)
    store = new_output_dir(spark, "feed_history_as_checking")
    accounts = TX.feed_accounts_as_checking(feed, 100.0)
    accounts.write.mode("errorifexists").parquet(f"{store}/accounts")
    HL.load_batch(spark, feed, spark.read.parquet(f"{store}/accounts"), store)
    return HL.read_history(spark, store)


def _history(spark, base_dir):
    return L.replay_history(_accounts(spark, base_dir), read_table(spark, base_dir, "account_commands"))


def replay_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    return _history(spark, base_dir).select(*L.LEDGER_COLUMNS)


def balance_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.balance_series(_history(spark, base_dir))


def top_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.top_transactions(_history(spark, base_dir), 5)


def failed_withdrawals_by_account(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.failed_withdrawals_by_account(_history(spark, base_dir))


def daily_closing_balances(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.daily_closing_balances(_history(spark, base_dir))


def monthly_account_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.monthly_account_statement(_history(spark, base_dir))


def apply_interest(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.apply_interest(_accounts(spark, base_dir), INTEREST_RATE, INTEREST_AT)


def preview_table(spark: SparkSession, base_dir: str, n: int = 1000) -> DataFrame:
    """The ``n`` register rows with the smallest account number (a repeatable preview)."""
    return preview(_accounts(spark, base_dir), ["account_number", "account_type", "opening_balance"], n,
                   order_by=["account_number"])
