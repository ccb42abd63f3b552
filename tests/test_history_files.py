"""Histories loaded straight from transaction files, posted interest and the audit of stated balances.

All files here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tests.oracle import  reference_sql
from tests.test_sources import _write
from tillpoint.operators import transactions as TX
from tillpoint.plans import history_loader as HL

AT = dt.datetime(2025, 10, 1)


@pytest.fixture()
def accounts(spark):
    rows = [("ACC-1", "savings", 100.0), ("ACC-2", "checking", 50.0), ("ACC-3", "savings", 0.0), ("ACC-4", "savings", 40.0)]
    return spark.createDataFrame(rows, "account_number string, account_type string, opening_balance double")


def _record(account, date, operation, amount, after, **more):
    return {"account_number": account, "date": date, "operation": operation, "amount": amount, "balance_after": after, **more}


def _write_files(folder):
    header = "operation,account_number,amount,date,balance_after,status\n"
    _write(f"{folder}/b.csv", header + "deposit,ACC-1,5,2025-1-2 0:0:0,105,success\n"
                                       "interest,ACC-2,5,2025-1-2 0:0:0,105,success\n"
                                       " withdraw ,ACC-1,1,2025-1-1 0:0:0,104,fail\n")
    _write(f"{folder}/a.JSON", json.dumps([
        _record("ACC-1", "3/3/2025 4:05", "deposit", "1", "101"), _record("ACC-1", "3/3/2025 4:05", "deposit", "1", "102"),
        _record("ACC-9", "3/3/2025 4:05", "deposit", "1", "1"), _record("ACC-2", "3/3/2025 4:05", "deposit", "1", None, balance="51"),
    ]))
    _write(f"{folder}/c.json", json.dumps([_record("ACC-3", "1/1/2024 0:00", "deposit", "x", "1"), _record("ACC-1", "1/1/2024 0:00", "deposit", "7", "200")]))


EXPECTED = [
    ("ACC-1", 1, "a.JSON", 1, "deposit", 101.0), ("ACC-1", 2, "a.JSON", 2, "deposit", 102.0), ("ACC-1", 3, "b.csv", 3, "withdraw", 104.0),
    ("ACC-1", 4, "b.csv", 1, "deposit", 105.0), ("ACC-1", 5, "c.json", 2, "deposit", 200.0), ("ACC-2", 1, "a.JSON", 4, "deposit", 51.0),
]


def _history(spark, store):
    return sorted((r.account_number, r.seq, r.src_file, r.position, r.type, r.balance) for r in HL.read_history(spark, store, TX.FILE_KEY).collect())


def test_files_load_in_order_whatever_the_batches_and_stops(spark, scratch_dir, accounts, monkeypatch):
    _write_files(f"{scratch_dir}/files")
    for n_batches in (1, 2, 5):
        HL.load_files(spark, f"{scratch_dir}/files", accounts, f"{scratch_dir}/store{n_batches}", n_batches)
        assert _history(spark, f"{scratch_dir}/store{n_batches}") == EXPECTED

    store, commit = f"{scratch_dir}/stopped", HL.C.commit

    def stop_at_second(spark, base, key, attempt):
        if key == "batch=2":
            raise InterruptedError("stopped for the test")
        commit(spark, base, key, attempt)

    monkeypatch.setattr(HL.C, "commit", stop_at_second)
    with pytest.raises(InterruptedError):
        HL.load_files(spark, f"{scratch_dir}/files", accounts, store, 3)
    assert _history(spark, store) == [r for r in EXPECTED if r[2] == "a.JSON"]
    monkeypatch.setattr(HL.C, "commit", commit)
    for _ in range(2):  # the second time, nothing is left to load
        HL.load_files(spark, f"{scratch_dir}/files", accounts, store, 3)
        assert _history(spark, store) == EXPECTED
    assert {(r.src_file, r.position, r.reason) for r in HL.read_quarantine(spark, store).collect()} == {("b.csv", 2, "operation_not_allowed"), ("c.json", 1, "bad_amount")}
    assert {r.account_number: r.balance for r in HL.read_closing(spark, store).collect()} == {"ACC-1": 200.0, "ACC-2": 51.0, "ACC-3": 0.0, "ACC-4": 40.0}


def test_records_are_read_once_a_batch(spark, scratch_dir, accounts, monkeypatch):
    _write_files(f"{scratch_dir}/files")
    read, stored = spark.sparkContext.accumulator(0), HL.stored

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    monkeypatch.setattr(HL, "stored", lambda df, name: stored(df, name).mapInPandas(counted, df.schema))
    HL.load_files(spark, f"{scratch_dir}/files", accounts, f"{scratch_dir}/store", 2)
    assert _history(spark, f"{scratch_dir}/store") == EXPECTED
    assert read.value == 9 * (1 + 2)  # once for the names of the files, then by each batch


def test_files_without_registered_accounts_count_as_loaded(spark, scratch_dir, accounts):
    _write_files(f"{scratch_dir}/files")
    _write(f"{scratch_dir}/files/aa.json", json.dumps([_record("ACC-9", "1/1/2024 0:00", "deposit", "7", "200"), _record(None, None, None, None, None)]))
    store = f"{scratch_dir}/store"
    assert [HL.load_files(spark, f"{scratch_dir}/files", accounts, store, 2) for _ in range(2)] == [2, 2]
    assert _history(spark, store) == EXPECTED
    loaded = [r.src_file for k in (1, 2) for r in spark.read.parquet(HL._part_path(spark, store, "loaded", k)).collect()]
    assert sorted(loaded) == ["a.JSON", "aa.json", "b.csv", "c.json"]


def test_interest_is_posted_once_and_later_files_follow_it(spark, scratch_dir, accounts):
    _write_files(f"{scratch_dir}/files")
    store = f"{scratch_dir}/store"
    HL.load_files(spark, f"{scratch_dir}/files", accounts, store)
    for _ in range(2):
        posted = HL.post_interest(spark, accounts, store, 10, AT, TX.FILE_KEY)
        assert sorted((r.account_number, r.seq, r.ts, r.amount, r.balance) for r in posted.collect()) == [("ACC-1", 6, AT, 20.0, 220.0), ("ACC-4", 1, AT, 4.0, 44.0)]
    assert {r.account_number: r.balance for r in HL.read_closing(spark, store).collect()} == {"ACC-1": 220.0, "ACC-2": 51.0, "ACC-3": 0.0, "ACC-4": 44.0}
    _write(f"{scratch_dir}/files/d.json", json.dumps([_record("ACC-4", "1/1/2024 0:00", "deposit", "7", "51")]))
    HL.load_files(spark, f"{scratch_dir}/files", accounts, store)
    assert _history(spark, store)[-1] == ("ACC-4", 2, "d.json", 1, "deposit", 51.0)
    assert HL.read_history(spark, store, TX.FILE_KEY).count() == len(EXPECTED) + 3


def test_other_extensions_fail_before_anything_is_loaded(spark, scratch_dir, accounts):
    _write_files(f"{scratch_dir}/files")
    _write(f"{scratch_dir}/files/z.xml", "<x/>")
    with pytest.raises(Exception, match="unsupported transaction file extension"):
        HL.load_files(spark, f"{scratch_dir}/files", accounts, f"{scratch_dir}/store")
    assert HL.committed_batches(spark, f"{scratch_dir}/store") == 0


def _over_history(query):
    return f"WITH history AS ({reference_sql('tillpoint.operators', 'load_account_history')}) {query}"
