"""The account ledger over a command stream that delivers commands out of order.

Commands come in the order of their time, but must be applied in the order of ``seq``. So each account holds its commands
back for WAIT of stream time. When a command has waited that long, it is applied, after all earlier ones that have come.
A command is late if one with a larger ``seq`` is more than WAIT older than itself; it is set aside and changes no balance.

Between batches, a state table holds each account's balance and its waiting commands, which are no more than WAIT of them.
Every batch looks at all accounts, so a command is applied when it has waited long enough, also if no new ones come for its
account. All of a batch's commands are applied in one pass over sorted rows (see ``tillpoint.streaming.accounts``).
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime, timedelta
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillpoint.operators import ledger as L
from tillpoint.streaming import sinks
from tillpoint.streaming.accounts import ACCOUNT, COMMAND, HISTORY, LATE, REGISTERED, WAITING, walk_accounts

WAIT = timedelta(days=8)
ROW_SCHEMA = (
    "part int, account_number string, account_type string, balance double, top bigint, command_id bigint, seq bigint, "
    "ts timestamp_ntz, type string, amount double, rate double, applied boolean, status string, reason string"
)
STATE_SCHEMA = f"{ROW_SCHEMA}, clock timestamp_ntz"
OUTPUT_SCHEMA = (
    "account_number string, seq bigint, ts timestamp_ntz, type string, amount double, balance double, status string, "
    "reason string, batch_id int"
)
_WAIT_US = int(WAIT / timedelta(microseconds=1))
_PIECE = 10_000


def find_late(seqs: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Which commands have one with a larger ``seq`` that is more than WAIT older; times are in microseconds."""
    order = np.argsort(times, kind="stable")
    largest = np.maximum.accumulate(np.append(np.iinfo(np.int64).min, seqs[order]))
    return largest[np.searchsorted(times[order], times - _WAIT_US, side="left")] > seqs


def release(waiting: list[tuple], account: tuple, clock: int) -> tuple[list[tuple], list[tuple], tuple]:
    """Apply what has waited long enough when all commands before ``clock`` (microseconds) have waited for WAIT.

    Returns the rows of the history and of late commands, what still waits, and the account. An applied command stays
    in the list until ``clock`` passes it, so that a copy of it that is still to come is known as one.
    """
    kind, balance, top = account
    known: dict[int, tuple] = {}
    for command in waiting:
        if command[0] not in known or command[6]:
            known[command[0]] = command
    commands = sorted(known.values(), key=lambda c: (c[1], c[0]))
    seqs, times = np.array([c[1] for c in commands]), np.array([c[2] for c in commands])
    new_top = max([c[1] for c in commands if c[2] < clock] + ([] if top is None else [top]), default=None)
    rows, still = [], []
    for command, late in zip(commands, find_late(seqs, times).tolist()):
        command_id, seq, time, ctype, amount, rate, applied = command
        due = new_top is not None and seq <= new_top
        if due and not applied:
            if late or (top is not None and seq < top):
                rows.append((seq, time, ctype, amount, None, None, "late", True))
            elif (result := L.apply_command(balance, kind, ctype, amount, rate)) is not None:
                balance, status, reason, amount = result
                rows.append((seq, time, ctype, amount, balance, status, reason, False))
        if time >= clock:
            still.append((*command[:6], applied or due))
    return rows, still, (kind, balance, new_top)


def _micros(time: datetime | None) -> int:
    return np.iinfo(np.int64).min if time is None else (time - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def apply_due(rows: Iterator[tuple], clock_before: int, clock: int) -> Iterator[tuple]:
    """Walk the rows of ROW_SCHEMA by account, kind and time: history, late commands, and the accounts and what waits.

    A busy account's commands are released piece by piece, as if they had come in several batches, so that no more than
    about twice WAIT of them are held at once.
    """
    for name, of_account in groupby(rows, itemgetter(1)):
        account, known, waiting, limit = None, False, [], _PIECE

        def released(until: int) -> Iterator[tuple]:
            nonlocal account, waiting
            found, waiting, account = release(waiting, account, until)
            for seq, time, ctype, amount, balance, status, reason, late in found:
                yield (LATE if late else HISTORY, name, None, balance, None, None, seq, time, ctype, amount, None, None, status, reason)

        for part, _, kind, balance, top, command_id, seq, time, ctype, amount, rate, applied, _, _ in of_account:
            if part in (ACCOUNT, REGISTERED):
                known = known or part == ACCOUNT
                account = account or (kind, None if kind is None else L._num(balance), top)
                continue
            known, account = True, account or (None, None, None)
            if part == COMMAND and time < clock_before:
                yield (LATE, name, None, None, None, None, seq, time, ctype, L._num(amount), None, None, None, "late")
                continue
            waiting.append((command_id, seq, time, ctype, L._num(amount), L._num(rate), bool(applied)))
            if len(waiting) >= limit:
                yield from released(time - _WAIT_US)
                limit = 2 * len(waiting) + _PIECE
        if any(command[2] < clock for command in waiting):
            yield from released(clock)
        if known:
            yield (ACCOUNT, name, *account, *[None] * 9)
        for command in waiting:
            yield (WAITING, name, None, None, None, *command, None, None)


def start_unordered_ledger(command_stream: DataFrame, accounts: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Append history rows to the table ``<out>/history`` and late commands to ``<out>/late``.

    The stream must deliver commands in the order of ``ts``, equal ones in any order, in batches of any size; those that
    come over WAIT after newer ones are set aside as late. A row without an account only moves the clock: one that is
    more than WAIT newer than all commands, sent when a stream ends, releases everything that still waits. Exact copies
    count once. Balances and waiting commands are kept in ``<checkpoint>/accounts``.
    """
    register = accounts.select("account_number", "account_type", F.col("opening_balance").alias("balance"))
    state = sinks.StateTable(command_stream.sparkSession, f"{checkpoint}/accounts", STATE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        before = state.before(batch_id)
        any_row = before.select("clock").first()  # all rows have the same clock
        clock_before, newest = any_row and any_row["clock"], batch.agg(F.max("ts")).first()[0]
        clock = max((t for t in (clock_before, newest and newest - WAIT) if t is not None), default=None)
        start, end = _micros(clock_before), _micros(clock)
        parts = {None: [before], REGISTERED: [register], COMMAND: [batch]}
        parts = {part: [df.where(F.col("account_number").isNotNull()) for df in some] for part, some in parts.items()}
        rows = walk_accounts(parts, ["ts"], lambda r: apply_due(r, start, end), ROW_SCHEMA).persist()
        for part, table in ((HISTORY, "history"), (LATE, "late")):
            sinks.write_batch(rows.where(F.col("part") == part).select(*L.LEDGER_COLUMNS), f"{out_dir}/{table}", batch_id)
        kept = rows.where(F.col("part").isin(ACCOUNT, WAITING))
        state.write(kept.withColumn("clock", F.lit(clock).cast("timestamp_ntz")), batch_id)
        rows.unpersist()

    return sinks.start(command_stream, checkpoint, handle, available_now)


def read_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """All commands that were applied or rejected so far."""
    return sinks.read_batches(spark, f"{out_dir}/history", OUTPUT_SCHEMA).select(*L.LEDGER_COLUMNS)


def read_late(spark: SparkSession, out_dir: str) -> DataFrame:
    """The commands that came too late to be applied."""
    late = sinks.read_batches(spark, f"{out_dir}/late", OUTPUT_SCHEMA)
    return late.select("account_number", "seq", "ts", "type", "amount")
