"""The ledger over commands that come out of order, against a replay of all commands that aren't late.

The commands are made up for the tests.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from tillpoint.operators import ledger as L
from tillpoint.streaming import sinks
from tillpoint.streaming import unordered_ledger as U

START = datetime(2024, 1, 1)
DAY = 86_400_000_000
COLUMNS = "command_id bigint, account_number string, seq bigint, ts timestamp_ntz, type string, amount double, rate double"


def some_commands(rng, n):
    """(command_id, seq, time, type, amount, rate) in the order of time, with copies and equal times."""
    out = []
    for seq in rng.sample(range(1, 3 * n), n):
        time = (seq // 3 + rng.choice([0, 0, 0, 2, 5, 8, 9, 15])) * DAY
        kind = rng.choice(["deposit", "withdraw", "withdraw", "interest", "other"])
        out += [(seq + 1000, seq, time, kind, float(rng.randint(0, 50)), 2.0)] * rng.choice([1, 1, 1, 2])
    return sorted(out, key=lambda c: (c[2], rng.random()))


def is_late(command, commands):
    return any(c[1] > command[1] and command[2] - c[2] > 8 * DAY for c in commands)


def test_any_split_gives_the_replay_of_commands_in_time():
    rng, late_seen = random.Random(5), 0
    for _ in range(300):
        commands = some_commands(rng, rng.randint(1, 40))
        rows, waiting, account, clock, newest = [], [], ("savings", 100.0, None), 0, 0
        at = 0
        while at < len(commands):
            size = rng.randint(1, 12)
            batch = commands[at : at + size]
            at += size
            waiting += [(*c, False) for c in batch]
            found, waiting, account = U.release(waiting, account, clock)  # the clock follows one batch later
            rows += found
            newest = batch[-1][2]
            clock = max(clock, newest - 8 * DAY)
        found, waiting, account = U.release(waiting, account, newest + 30 * DAY)
        rows += found
        assert waiting == []
        late = {c[1] for c in commands if is_late(c, commands)}
        late_seen += len(late)
        assert sorted(r[0] for r in rows if r[-1]) == sorted(late)
        balance, expected = 100.0, []
        for _, seq, time, kind, amount, rate in sorted({c for c in commands if c[1] not in late}, key=lambda c: c[1]):
            result = L.apply_command(balance, "savings", kind, amount, rate)
            if result is not None:
                balance, status, reason, amount = result
                expected.append((seq, time, kind, amount, balance, status, reason, False))
        assert [r for r in rows if not r[-1]] == expected
    assert late_seen > 100


def test_stream_with_a_stop_and_late_commands(spark, scratch_dir):
    rng, rows = random.Random(8), []
    for k, name in enumerate(["A", "B", "unknown"]):
        for c in some_commands(rng, 40):
            rows.append((10_000 * k + c[0], name, c[1], START + timedelta(microseconds=c[2]), *c[3:]))
    rows.sort(key=lambda r: r[3])
    accounts = spark.createDataFrame([("A", "checking", 50.0), ("B", "savings", 500.0)], "account_number string, account_type string, opening_balance double")
    src, out, state = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state"
    tick = (None, None, None, rows[-1][3] + timedelta(days=30), None, None, None)
    for part in (rows[:50], rows[50:], [tick]):
        spark.createDataFrame(part, COLUMNS).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(COLUMNS).option("maxFilesPerTrigger", 1).parquet(src)
        sinks.run(U.start_unordered_ledger(stream, accounts, out, state))
    micros = lambda r: (r[0], r[2], (r[3] - START) // timedelta(microseconds=1))
    of = {name: [micros(r) for r in rows if r[1] == name] for name in ("A", "B", "unknown")}
    late = {(r[1], r[2]) for r in rows if is_late(micros(r), of[r[1]])}
    assert late and sorted((r.account_number, r.seq) for r in U.read_late(spark, out).collect()) == sorted(late)
    in_time = spark.createDataFrame([r for r in rows if (r[1], r[2]) not in late], COLUMNS)
    expected = L.replay_ledger(accounts, in_time)
    assert sorted(map(repr, U.read_history(spark, out).collect())) == sorted(map(repr, expected.collect()))


def test_each_batch_reads_the_accounts_table_once(spark, scratch_dir, monkeypatch):
    plans, walk = [], U.walk_accounts

    def seen(*args):
        rows = walk(*args)
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows

    monkeypatch.setattr(U, "walk_accounts", seen)
    accounts = spark.createDataFrame([("A", "checking", 50.0)], "account_number string, account_type string, opening_balance double")
    src, out, state = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/state"
    for day in (1, 2, 60):  # the last one has no account and only moves the clock
        command = (day, "A" if day < 60 else None, day, START + timedelta(days=day), "deposit", 5.0, None)
        spark.createDataFrame([command], COLUMNS).coalesce(1).write.mode("append").parquet(src)
        stream = spark.readStream.schema(COLUMNS).option("maxFilesPerTrigger", 1).parquet(src)
        sinks.run(U.start_unordered_ledger(stream, accounts, out, state))
    assert [sum("Relation" in line and "clock#" in line for line in plan.splitlines()) for plan in plans] == [0, 1, 1]
    assert [r.balance for r in U.read_history(spark, out).orderBy("seq").collect()] == [55.0, 60.0]


def test_a_busy_account_is_released_in_pieces(monkeypatch):
    monkeypatch.setattr(U, "_PIECE", 7)
    held, release = [], U.release
    monkeypatch.setattr(U, "release", lambda waiting, *rest: held.append(len(waiting)) or release(waiting, *rest))
    commands = [(seq, seq, seq * DAY, "deposit", 1.0, None) for seq in range(1, 1001)]
    rows = [(U.REGISTERED, "A", "checking", 0.0, *[None] * 10)]
    rows += [(U.COMMAND, "A", None, None, None, *c, None, None, None) for c in commands]
    out = list(U.apply_due(iter(rows), 0, 992 * DAY))
    assert [(r[6], r[3]) for r in out if r[0] == U.HISTORY] == [(seq, float(seq)) for seq in range(1, 992)]
    assert [r[6] for r in out if r[0] == U.WAITING] == list(range(992, 1001))
    assert max(held) < 40
