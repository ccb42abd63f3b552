"""Streams equal their batch jobs across batch splits, stops and restarts.

Commands, feed rows, log lines and host samples here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tillpoint.operators import funnel as FN
from tillpoint.operators import ledger as L
from tillpoint.operators import telemetry as TM
from tillpoint.operators import transactions as TX
from tillpoint.streaming import funnel as SF
from tillpoint.streaming import ledger as SL
from tillpoint.streaming import sinks
from tillpoint.streaming import telemetry as STM
from tillpoint.streaming import transactions as STX


def _write_chunk(df_pd: pd.DataFrame, schema: pa.Schema, folder: str, k: int) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pandas(df_pd, schema=schema, preserve_index=False), os.path.join(folder, f"chunk-{k:03d}.parquet"))
    time.sleep(0.05)  # file streams take files oldest first


def _same(a, b):
    """Multiset equality of two small results."""
    rows_a = sorted((tuple(r) for r in a.collect()), key=repr)
    rows_b = sorted((tuple(r) for r in b.select(*a.columns).collect()), key=repr)
    assert rows_a == rows_b


CMD_SCHEMA = pa.schema([("command_id", pa.int64()), ("account_number", pa.string()), ("seq", pa.int64()),
                        ("ts", pa.timestamp("us")), ("type", pa.string()), ("amount", pa.float64()),
                        ("rate", pa.float64())])


def _commands():
    t0 = dt.datetime(2024, 1, 1)
    rows, cid = [], 100
    kinds = ["deposit", "withdraw", "withdraw", "interest", "deposit", "Withdraw", "withdraw"]
    for seq in range(1, 61):
        acc = ["A1", "S1", "S1", "A2", "ZZ"][seq % 5]
        typ = kinds[seq % len(kinds)]
        rows.append((cid, acc, seq, t0 + dt.timedelta(minutes=seq), typ,
                     None if typ == "interest" else float((seq * 37) % 300), 2.0 if typ == "interest" else None))
        cid += 1
    return pd.DataFrame(rows, columns=[f.name for f in CMD_SCHEMA])


def test_ledger_stream_equals_batch_across_restart(spark, scratch_dir):
    cmds = _commands()
    chunks = [cmds.iloc[0:20], pd.concat([cmds.iloc[19:20], cmds.iloc[20:41]]), cmds.iloc[41:60], cmds.iloc[59:60]]
    accounts = spark.createDataFrame([("A1", "checking", 100.0), ("A2", "checking", 0.0), ("S1", "savings", 500.0)],
                                     "account_number string, account_type string, opening_balance double")
    src, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    schema = spark.createDataFrame(cmds.iloc[:1]).schema
    for k in (0, 1):
        _write_chunk(chunks[k], CMD_SCHEMA, src, k)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    sinks.run(SL.start_ledger(stream(), accounts, out, cp))
    for k in (2, 3):
        _write_chunk(chunks[k], CMD_SCHEMA, src, k)
    sinks.run(SL.start_ledger(stream(), accounts, out, cp))
    batch = L.replay_ledger(accounts, spark.createDataFrame(cmds, schema))
    _same(SL.read_history(spark, out), batch)


FEED_COLS = ["row_id", "src_file", "account_number", "account_type", "date", "operation", "amount",
             "balance_after", "balance", "status"]


def _feed():
    ops = ["deposit", "withdraw", " interest", "diposit", "", None, "withdraw"]
    rows = []
    for i in range(1, 41):
        rows.append((i, f"f{i // 10}.csv", ["A1", "S1", "XX"][i % 3], "x", ["2025-1-2 3:4:5", "2/1/2025 3:04", "bad"][i % 3],
                     ops[i % len(ops)], ["5", "-1", "1e2", "abc"][i % 4], [None, "7", ""][i % 3], "9", "success"))
    return pd.DataFrame(rows, columns=FEED_COLS)


def test_cleaning_stream_equals_batch(spark, scratch_dir):
    feed = _feed()
    schema = pa.schema([(c, pa.int64() if c == "row_id" else pa.string()) for c in FEED_COLS])
    accounts = spark.createDataFrame([("A1", "checking", 1.0), ("S1", "savings", 1.0)],
                                     "account_number string, account_type string, opening_balance double")
    src, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    _write_chunk(feed.iloc[:15], schema, src, 0)
    sdf = spark.createDataFrame(feed)
    stream = lambda: spark.readStream.schema(sdf.schema).option("maxFilesPerTrigger", 1).parquet(src)
    sinks.run(STX.start_transaction_cleaning(stream(), accounts, out, cp))
    _write_chunk(feed.iloc[15:], schema, src, 1)
    sinks.run(STX.start_transaction_cleaning(stream(), accounts, out, cp))
    _same(STX.read_history(spark, out), TX.clean_transactions(sdf, accounts))
    _same(STX.read_quarantine(spark, out), TX.rejected_transactions(sdf, accounts))


def test_funnel_stream_equals_batch(spark, scratch_dir):
    purchases = spark.createDataFrame([(1, "h"), (2, '{"user_id": "a", "category": "X"}'), (3, '{"user_id": "b", "category": "Y"}')],
                                      "line_no long, line string")
    visits = pd.DataFrame([(10 + i, s) for i, s in enumerate(["user_id,source", "a,web", "b,mail", "c,web", "a,x,y", "", " a,web\r"])],
                          columns=["line_no", "line"])
    schema = pa.schema([("line_no", pa.int64()), ("line", pa.string())])
    src, out, cp = f"{scratch_dir}/in", f"{scratch_dir}/out", f"{scratch_dir}/cp"
    lookup = SF.build_lookup(spark, purchases, out)
    _write_chunk(visits.iloc[:3], schema, src, 0)
    vdf = spark.createDataFrame(visits)
    stream = lambda: spark.readStream.schema(vdf.schema).option("maxFilesPerTrigger", 1).parquet(src)
    sinks.run(SF.start_purchase_funnel(stream(), lookup, out, cp))
    _write_chunk(visits.iloc[3:], schema, src, 1)
    sinks.run(SF.start_purchase_funnel(stream(), lookup, out, cp))
    _same(SF.read_funnel(spark, out), FN.purchase_funnel(vdf, purchases))
    assert {r.line_no for r in SF.read_quarantine(spark, out).collect()} == {14, 15}


SAMPLE_SCHEMA = pa.schema([("sample_id", pa.int64()), ("host", pa.string()), ("ts", pa.timestamp("us")),
                           ("arrived_at", pa.timestamp("us")), ("cpu_idle", pa.float64()), ("mem_total_kb", pa.int64()),
                           ("mem_available_kb", pa.int64()), ("disk_pct", pa.int32())])


def _samples():
    t0 = dt.datetime(2024, 6, 1)
    rows = []
    for i in range(30):
        ts = t0 + dt.timedelta(minutes=20 * i)
        rows.append((i, f"h{i % 2}", ts, ts + dt.timedelta(seconds=5), 50.0, 1000, [100, 300, 191][i % 3], 5))
    late_ts = t0 + dt.timedelta(minutes=20 * 25) - dt.timedelta(hours=2)
    rows.append((99, "h0", late_ts, t0 + dt.timedelta(minutes=20 * 25, seconds=10), 50.0, 1000, 50, 5))
    return pd.DataFrame(rows, columns=[f.name for f in SAMPLE_SCHEMA])


def test_telemetry_streams(spark, scratch_dir):
    s = _samples().sort_values("arrived_at")
    chunks = [s.iloc[:12], pd.concat([s.iloc[11:12], s.iloc[12:25]]), s.iloc[25:]]
    src = f"{scratch_dir}/in"
    for k, c in enumerate(chunks):
        _write_chunk(c, SAMPLE_SCHEMA, src, k)
    sdf = spark.createDataFrame(s).withColumn("processes", F.lit(None).cast(
        "array<struct<pid:bigint,command:string,mem_pct:double,cpu_pct:double>>"))
    stream = lambda: spark.readStream.schema(sdf.drop("processes").schema).option("maxFilesPerTrigger", 1).parquet(src)
    sinks.run(STM.start_utilization_alerts(stream(), f"{scratch_dir}/o1", f"{scratch_dir}/c1"))
    _same(STM.read_states(spark, f"{scratch_dir}/o1"), TM.utilization_alerts(sdf))
    sinks.run(STM.start_hourly_host_alerts(stream(), f"{scratch_dir}/o2", f"{scratch_dir}/c2"))
    expected = (TM.classify(TM.distinct_samples(sdf))
                .groupBy("host", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("window_start"))
                .agg(F.count(F.lit(1)).alias("samples"), F.count(F.when(F.col("state") == "alert", 1)).alias("alerts")))
    _same(STM.read_hourly(spark, f"{scratch_dir}/o2"), expected)


def test_ledger_fold_holds_no_account_whole():
    read = []

    def rows():
        yield (SL.REGISTERED, "A", "checking", 10.0, *[None] * 9)
        for seq in range(1, 1001):
            read.append(seq)
            yield (SL.COMMAND, "A", None, None, seq, seq, seq, "deposit", 1.0, None, None, None, None)

    out = SL.apply_commands(rows())
    assert next(out)[3] == 11.0 and read == [1]
    *_, last = out
    assert last == (SL.ACCOUNT, "A", "checking", 1010.0, 1000, 1000, *[None] * 6, 1000)
