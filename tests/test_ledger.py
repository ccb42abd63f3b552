"""Transaction cleaning and account ledger: reference SQL, brute force and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from tillpoint.operators import ledger as L
from tillpoint.operators import transactions as TX
from tillpoint.plans import ledger_jobs as J

SQL_CHECKED = [
    "clean_transactions", "rejected_transactions", "transactions_for_accounts",
    "normalize_timestamps", "feed_rejection_summary", "distinct_accounts",
    "load_account_history", "closing_balances", "top_loaded_transactions",
    "validate_accounts", "open_accounts", "apply_interest", "preview_table",
]


def brute_force_replay(accounts, commands):
    """Plain-Python replay of the ledger rules, the reference for the fold."""
    reg = {a["account_number"]: (a["account_type"], a["opening_balance"]) for a in accounts}
    seen, by_acc = set(), {}
    for c in commands:
        if c["command_id"] in seen:
            continue
        seen.add(c["command_id"])
        by_acc.setdefault(c["account_number"], []).append(c)
    out = []
    for acc, cmds in by_acc.items():
        kind, bal = reg.get(acc, (None, None))
        for c in sorted(cmds, key=lambda r: r["seq"]):
            res = L.apply_command(bal, kind, c["type"], c["amount"], c["rate"])
            if res is None:
                continue
            bal, status, reason, amt = res
            out.append((acc, c["seq"], c["ts"], c["type"], amt, bal, status, reason))
    return out


def test_replay_matches_brute_force(spark, sf_small):
    from tillpoint.sources.tables import read_table
    accounts = [r.asDict() for r in read_table(spark, sf_small, "accounts").collect()]
    commands = [r.asDict() for r in read_table(spark, sf_small, "account_commands").collect()]
    expected = brute_force_replay(accounts, commands)
    got = [tuple(r) for r in J.replay_ledger(spark, sf_small).collect()]
    assert len(got) == len(expected)
    key = lambda r: (r[0], r[1])
    for g, e in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert g[:4] == e[:4] and g[6:] == e[6:]
        assert (g[4] is None and e[4] is None) or g[4] == pytest.approx(e[4])
        assert (g[5] is None and e[5] is None) or g[5] == pytest.approx(e[5])


# Made-up accounts and commands for the tests below.
ACC = [("A1", "checking", 100.0), ("S1", "savings", 100.0)]
T0 = dt.datetime(2024, 1, 1)


def _cmds(spark, rows):
    data = [(i + 1 if cid is None else cid, acc, seq, T0 + dt.timedelta(hours=seq), typ, amt, rate)
            for i, (cid, acc, seq, typ, amt, rate) in enumerate(rows)]
    return spark.createDataFrame(data, "command_id long, account_number string, seq long, ts timestamp_ntz, "
                                 "type string, amount double, rate double")


def _accounts(spark):
    return spark.createDataFrame(ACC, "account_number string, account_type string, opening_balance double")


def test_checking_example(spark):
    steps = [("deposit", 30), ("withdraw", 125), ("withdraw", 10), ("deposit", 70), ("deposit", 400), ("withdraw", 90)]
    cmds = _cmds(spark, [(None, "A1", i + 1, t, float(a), None) for i, (t, a) in enumerate(steps)])
    rows = L.replay_ledger(_accounts(spark), cmds).orderBy("seq").collect()
    assert [r.balance for r in rows] == [130, 5, 5, 75, 475, 385]
    assert rows[2].status == "fail"
    top = L.top_transactions(L.replay_history(_accounts(spark), cmds), 3).orderBy("rank").collect()
    assert [r.amount for r in top] == [400, 125, 90]


def test_savings_example_and_rejections(spark):
    cmds = _cmds(spark, [
        (None, "S1", 1, "deposit", 100.0, None), (None, "S1", 2, "withdraw", 100.0, None),
        (None, "S1", 3, "deposit", 100.0, None), (None, "S1", 4, "interest", None, 5.0),
        (None, "S1", 5, "interest", None, 0.0), (None, "S1", 6, "deposit", -100.0, None),
        (None, "S1", 7, "Deposit", 10.0, None), (None, "S1", 8, "interest", None, None),
        (None, "A1", 1, "interest", None, 5.0), (None, "ZZ", 1, "deposit", 5.0, None),
        (77, "S1", 9, "withdraw", 500.0, None), (77, "S1", 9, "withdraw", 500.0, None),
    ])
    rows = {(r.account_number, r.seq): r for r in L.replay_ledger(_accounts(spark), cmds).collect()}
    assert [rows[("S1", k)].balance for k in (1, 2, 3, 4)] == [200, 100, 200, 210]
    assert rows[("S1", 4)].amount == 10.0
    assert ("S1", 5) not in rows
    assert rows[("S1", 6)].reason == "bad_amount" and rows[("S1", 7)].reason == "unknown_type"
    assert rows[("S1", 8)].reason == "missing_rate" and rows[("A1", 1)].reason == "interest_on_checking"
    assert rows[("ZZ", 1)].reason == "unknown_account" and rows[("ZZ", 1)].balance is None
    assert rows[("S1", 9)].status == "fail"
    assert len(rows) == 10  # zero interest and the redelivered copy leave no row


def test_cleaning_reasons(spark):
    # Made-up feed rows for the test, each broken in one way on purpose.
    feed = spark.createDataFrame([
        (1, "f.csv", "A1", "2025-1-2 3:4:5", "deposit", "1e2", "5", None, "success"),
        (2, "f.csv", "A1", "2025-01-02 03:04", " withdraw\t", "0", None, "-7.5", "succes"),
        (3, "f.csv", "A1", "2/1/2025 3:04", "interest", "5", "5", None, "success"),
        (4, "f.csv", "S1", "2/1/2025 3:04:05", "interest", "5", "5", None, "success"),
        (5, "f.csv", "A1", "2025-02-30 01:01:01", "deposit", "5", "5", None, "success"),
        (6, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "12,50", "5", None, "success"),
        (7, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "nan", "5", None, "success"),
        (8, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "-1", "5", None, "success"),
        (9, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "1", "", "5", "success"),
        (10, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "1", "x1", None, "success"),
        (11, "f.csv", "A1", " 2025-01-02 01:01:01", "deposit", "1", "1", None, "success"),
        (12, "f.csv", "A1", "2025-01-02 01:01:01", "", "1", "1", None, "success"),
        (13, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "", "1", None, "success"),
        (14, "f.csv", "A1", "2025-01-02 01:01:01", "deposit", "1_000", "1", None, "success"),
        (15, "f.csv", "XX", "2025-01-02 01:01:01", "deposit", "1", "1", None, "success"),
    ], "row_id long, src_file string, account_number string, date string, operation string, "
       "amount string, balance_after string, balance string, status string").withColumn("account_type", F.lit("x"))
    reasons = {r.row_id: r.reason for r in TX.rejected_transactions(feed, _accounts(spark)).collect()}
    assert reasons == {3: "operation_not_allowed", 5: "bad_date", 6: "bad_amount", 7: "bad_amount",
                       8: "negative_amount", 9: "missing_balance", 10: "bad_balance", 11: "bad_date",
                       12: "missing_operation", 13: "missing_amount", 14: "bad_amount"}
    kept = {r.row_id: r for r in TX.clean_transactions(feed, _accounts(spark)).collect()}
    assert set(kept) == {1, 2, 4}
    assert kept[1].amount == 100.0 and kept[2].type == "withdraw" and kept[2].balance == -7.5
    assert kept[4].ts == dt.datetime(2025, 1, 2, 3, 4, 5)


def test_account_numbers_are_gap_free(spark):
    apps = spark.createDataFrame(
        [(i, "Ivan Petrov" if i % 3 else "ivan petrov", "savings", 10.0) for i in range(1, 40)],
        "app_id long, holder string, account_type string, opening_balance double")
    screened = L.validate_accounts(apps)
    valid = screened.where(F.col("reason").isNull()).drop("reason")
    nums = [r.account_number for r in L.assign_account_numbers(valid).orderBy("app_id").collect()]
    assert nums == [f"ACC-{1001 + i}" for i in range(len(nums))]


def test_holder_rules(spark):
    # Made-up applicants for the test.
    apps = spark.createDataFrame([
        (1, "Ivan Petrov", "checking", None), (2, "Иван Petrov", "savings", 0.0),
        (3, "Ivan Petrov Jr", "checking", 1.0), (4, "Anna-Maria Li", "checking", 1.0),
        (5, " Ivan Petrov", "checking", 1.0), (6, "Ivan Petrov", "premium", 1.0),
        (7, "Ivan Petrov", "checking", -1.0), (8, None, "checking", 1.0)],
        "app_id long, holder string, account_type string, opening_balance double")
    got = {r.app_id: r.reason for r in L.validate_accounts(apps).collect()}
    assert got == {1: None, 2: None, 3: "bad_holder", 4: "bad_holder", 5: "bad_holder",
                   6: "bad_account_type", 7: "negative_balance", 8: "bad_holder"}


def test_history_loader_resumes_without_duplicates(spark, sf_small):
    from tillpoint.plans import history_loader as HL
    from tillpoint.session import new_output_dir
    from tillpoint.sources.tables import read_table
    feed, accounts = read_table(spark, sf_small, "transaction_feed"), read_table(spark, sf_small, "accounts")
    store = new_output_dir(spark, "loader-test")
    HL.load_in_batches(spark, feed, accounts, store, 3)
    HL.load_batch(spark, feed, accounts, store)  # every file is loaded already: adds nothing
    once = HL.read_history(spark, store)
    single = TX.load_account_history(feed, accounts)
    assert once.count() == single.count()
    assert once.exceptAll(single).count() == 0
    closing = {r.account_number: r.balance for r in HL.read_closing(spark, store).collect()}
    direct = {r.account_number: r.balance for r in TX.closing_balances(feed, accounts).collect()}
    assert closing == direct


def test_derived_views_match_brute_force(spark, sf_small):
    from collections import defaultdict

    from tillpoint.sources.tables import read_table
    accounts = [r.asDict() for r in read_table(spark, sf_small, "accounts").collect()]
    commands = [r.asDict() for r in read_table(spark, sf_small, "account_commands").collect()]
    hist = [h for h in brute_force_replay(accounts, commands) if h[6] in ("success", "fail")]
    by_acc = defaultdict(list)
    for h in hist:
        by_acc[h[0]].append(h)
    series = {(a, i + 1): (h[1], h[5]) for a, hs in by_acc.items() for i, h in enumerate(sorted(hs, key=lambda x: x[1]))}
    got = {(r.account_number, r.step): (r.seq, r.balance) for r in J.balance_series(spark, sf_small).collect()}
    assert got.keys() == series.keys()
    assert all(got[k][0] == series[k][0] and got[k][1] == pytest.approx(series[k][1]) for k in got)
    top = {}
    for a, hs in by_acc.items():
        ranked = sorted(hs, key=lambda h: (-abs(h[4]), -h[2].timestamp(), h[1]))[:5]
        for i, h in enumerate(ranked):
            top[(a, i + 1)] = h[1]
    assert {(r.account_number, r.rank): r.seq for r in J.top_transactions(spark, sf_small).collect()} == top
    fw = {}
    for a, hs in by_acc.items():
        w = [h for h in hs if h[3] == "withdraw"]
        if w:
            failed = [h for h in w if h[6] == "fail"]
            fw[a] = (len(w), len(failed), sum(h[4] for h in failed))
    got = {r.account_number: (r.withdrawals, r.failed, r.failed_amount) for r in J.failed_withdrawals_by_account(spark, sf_small).collect()}
    assert got.keys() == fw.keys()
    assert all(got[a][:2] == fw[a][:2] and got[a][2] == pytest.approx(fw[a][2]) for a in got)
    daily = {}
    for a, hs in by_acc.items():
        for h in sorted(hs, key=lambda x: x[1]):
            daily[(a, h[2].date())] = h[5]
    got = {(r.account_number, r.day): r.balance for r in J.daily_closing_balances(spark, sf_small).collect()}
    assert got.keys() == daily.keys()
    assert all(got[k] == pytest.approx(daily[k]) for k in got)


def test_feed_history_as_checking(spark, sf_small):
    from tillpoint.sources.tables import read_table
    feed = read_table(spark, sf_small, "transaction_feed")
    got = J.feed_history_as_checking(spark, sf_small)
    accounts = TX.feed_accounts_as_checking(feed)
    expected = TX.load_account_history(feed, accounts)
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    assert got.where("type = 'interest'").count() == 0


def test_monthly_statement_matches_brute_force(spark, sf_small):
    from collections import defaultdict

    from tillpoint.sources.tables import read_table
    accounts = [r.asDict() for r in read_table(spark, sf_small, "accounts").collect()]
    commands = [r.asDict() for r in read_table(spark, sf_small, "account_commands").collect()]
    hist = [h for h in brute_force_replay(accounts, commands) if h[6] in ("success", "fail")]
    groups = defaultdict(list)
    for h in hist:
        groups[(h[0], h[2].date().replace(day=1))].append(h)
    expected = {}
    for k, hs in groups.items():
        ok = [h for h in hs if h[6] == "success"]
        expected[k] = (len(hs), sum(h[4] for h in ok if h[3] == "deposit"), sum(h[4] for h in ok if h[3] == "withdraw"),
                       sum(h[4] for h in ok if h[3] == "interest"), sum(1 for h in hs if h[6] == "fail"),
                       max(hs, key=lambda h: h[1])[5])
    got = {(r.account_number, r.month): tuple(r)[2:] for r in J.monthly_account_statement(spark, sf_small).collect()}
    assert got.keys() == expected.keys()
    for k, v in got.items():
        assert v[0] == expected[k][0] and v[4] == expected[k][4]
        assert v[1:4] == pytest.approx(expected[k][1:4]) and v[5] == pytest.approx(expected[k][5])


def test_second_sixty_is_impossible(spark):
    df = spark.createDataFrame([(1, "2025-01-01 10:20:60"), (2, "2025-01-01 10:20:59"), (3, "1/1/2025 10:60")],
                               "row_id long, date string")
    got = {r.row_id: r.matched_format for r in TX.normalize_timestamps(df).collect()}
    assert got == {1: None, 2: 1, 3: None}
