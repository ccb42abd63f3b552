"""The account ledger over a command stream, with per-account state.

Between batches a state table keeps, per account, its balance, type, last applied ``seq`` and command id, and the step
count. Each micro-batch's commands are sorted by account and ``seq`` and folded in one pass with the same transition
function as the batch replay (see ``tillpoint.streaming.accounts``). A redelivered copy of the last applied command is
skipped; any other command whose ``seq`` is not above the last applied one is rejected as ``late``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import ledger as L
from tillpoint.streaming import sinks
from tillpoint.streaming.accounts import ACCOUNT, COMMAND, HISTORY, REGISTERED, walk_accounts

ROW_SCHEMA = (
    "part int, account_number string, account_type string, balance double, command_id bigint, seq bigint, "
    "ts timestamp_ntz, type string, amount double, rate double, status string, reason string, step int"
)
OUTPUT_SCHEMA = f"{L.HISTORY_SCHEMA}, batch_id int"


def apply_commands(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Walk the rows of ROW_SCHEMA by account, kind, ``seq`` and command: history, and the accounts that have had commands.

    An account's row holds its last command.
    """
    for name, of_account in groupby(rows, itemgetter(1)):
        found, kind, balance, last_seq, last_cmd, step = False, None, None, None, None, 0
        for part, _, account_type, before, cmd, seq, ts, ctype, amount, rate, _, _, steps in of_account:
            if part in (ACCOUNT, REGISTERED):
                if not found:
                    found, kind, last_seq, last_cmd, step = True, account_type, seq, cmd, steps or 0
                    balance = None if kind is None else L._num(before)
                continue
            if last_seq is not None and seq == last_seq and cmd == last_cmd:
                continue
            amount = L._num(amount)
            if last_seq is not None and seq <= last_seq:
                status, reason = "rejected", "late"
            else:
                last_seq, last_cmd = seq, cmd
                result = L.apply_command(balance, kind, ctype, amount, L._num(rate))
                if result is None:
                    continue
                balance, status, reason, amount = result
            if status != "rejected":
                step += 1
            yield (HISTORY, name, None, balance, None, seq, ts, ctype, amount, None, status, reason, None if status == "rejected" else step)
        if last_seq is not None:
            yield (ACCOUNT, name, kind, balance, last_cmd, last_seq, *[None] * 6, step)


def start_ledger(command_stream: DataFrame, accounts: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append every history row to a table under ``<out>/history``; balances are kept in ``<checkpoint>/accounts``."""
    register = accounts.select("account_number", "account_type", F.col("opening_balance").alias("balance"))
    register = register.where(F.col("account_number").isNotNull())
    state = sinks.StateTable(command_stream.sparkSession, f"{checkpoint}/accounts", ROW_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parts = {ACCOUNT: [state.before(batch_id)], REGISTERED: [register], COMMAND: [batch]}
        rows = walk_accounts(parts, ["seq", "command_id"], apply_commands, ROW_SCHEMA).persist()
        history = rows.where(F.col("part") == HISTORY).select(*L.LEDGER_COLUMNS, "step")
        sinks.write_batch(history, f"{out_dir}/history", batch_id)
        state.write(rows.where(F.col("part") == ACCOUNT), batch_id)
        rows.unpersist()

    return sinks.start(command_stream, checkpoint, handle, available_now)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    return sinks.read_batches(spark, f"{out_dir}/history", OUTPUT_SCHEMA).select(*L.LEDGER_COLUMNS)
