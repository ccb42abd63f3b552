"""Files with extra columns, empty or of one name; quotes in the funnel; interest in any time zone."""

import csv
import time
from datetime import datetime
from pathlib import Path

from tillpoint.operators.funnel import purchase_funnel
from tillpoint.operators.ledger import apply_interest
from tillpoint.plans.history_loader import load_batch, read_closing, read_history
from tillpoint.plans import ledger_jobs
from tillpoint.sources.tables import read_table


def test_interest_is_posted_at_the_given_time(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        accounts = spark.createDataFrame([("S", "savings", 50.0)], "account_number string, account_type string, balance double")
        row = apply_interest(accounts, 2.0, datetime(2024, 1, 1), balance_col="balance").selectExpr("string(ts)", "balance").first()
    finally:
        monkeypatch.delenv("TZ")
        time.tzset()
    assert tuple(row) == ("2024-01-01 00:00:00", 51.0)


def test_history_covers_accounts_opened_between_batches(spark, scratch_dir):
    columns = "row_id long, src_file string, account_number string, account_type string, date string, operation string, amount string, balance_after string, balance string, status string"
    row = lambda i, file, account, balance: (i, file, account, "checking", "2025-03-01 10:00:00", "deposit", "5", balance, None, "success")
    accounts = lambda *names: spark.createDataFrame([(n, "checking", 7.0) for n in names], "account_number string, account_type string, opening_balance double")
    first = [row(1, "a", "A", "10"), row(2, "a", "A", "15")]
    load_batch(spark, spark.createDataFrame(first, columns), accounts("A"), scratch_dir)
    load_batch(spark, spark.createDataFrame([*first, row(3, "b", "A", "20"), row(4, "b", "B", "12")], columns), accounts("A", "B", "C"), scratch_dir)
    assert sorted((r.account_number, r.seq, r.row_id) for r in read_history(spark, scratch_dir).collect()) == [("A", 1, 1), ("A", 2, 2), ("A", 3, 3), ("B", 1, 4)]
    assert sorted(map(tuple, read_closing(spark, scratch_dir).collect())) == [("A", 20.0, 3), ("B", 12.0, 1), ("C", 7.0, None)]


def test_repeated_transactions_against_grouping_in_python(spark, sf_small):
    files = {r.row_id: r.src_file for r in read_table(spark, sf_small, "transaction_feed").select("row_id", "src_file").collect()}
    groups = {}
    for r in ledger_jobs.clean_transactions(spark, sf_small).collect():
        groups.setdefault((r.account_number, r.ts, r.type, r.amount, r.balance, r.status), []).append(r.row_id)
    expected = {(min(ids), *key, len(ids), len({files[i] for i in ids} - {None})) for key, ids in groups.items() if len(ids) > 1}
    rows = ledger_jobs.repeated_transactions(spark, sf_small).collect()
    assert expected and len(rows) == len(expected) and set(map(tuple, rows)) == expected
