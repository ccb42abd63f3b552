"""Laws: cleaning splits its input exactly; results do not depend on partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import ledger as L
from tillpoint.operators import transactions as TX
from tillpoint.plans.ranking import number_within_groups
from tillpoint.sources.tables import read_table


def test_clean_and_rejected_split_registered_rows(spark, sf_small):
    feed, accounts = read_table(spark, sf_small, "transaction_feed"), read_table(spark, sf_small, "accounts")
    registered = {r.row_id for r in TX.transactions_for_accounts(feed, accounts).collect()}
    kept = [r.row_id for r in TX.clean_transactions(feed, accounts).collect()]
    rejected = [r.row_id for r in TX.rejected_transactions(feed, accounts).collect()]
    assert len(kept) == len(set(kept)) and len(rejected) == len(set(rejected))
    assert set(kept).isdisjoint(rejected)
    assert set(kept) | set(rejected) == registered


def test_reconciliation_adds_up_per_file(spark, sf_small):
    feed, accounts = read_table(spark, sf_small, "transaction_feed"), read_table(spark, sf_small, "accounts")
    per_file = {r.src_file: r.n for r in TX.feed_rejection_summary(feed, accounts)
                .groupBy("src_file").agg(F.sum("n").alias("n")).collect()}
    rows = {r.src_file: r["count"] for r in feed.groupBy("src_file").count().collect()}
    assert per_file == rows


@pytest.mark.parametrize("parts", [1, 3, 11])
def test_replay_does_not_depend_on_partitions(spark, sf_small, parts):
    accounts, commands = read_table(spark, sf_small, "accounts"), read_table(spark, sf_small, "account_commands")
    base = L.replay_history(accounts, commands, partitions=5)
    other = L.replay_history(accounts, commands.repartition(7), partitions=parts)
    assert base.count() == other.count()
    assert base.exceptAll(other).count() == 0


@pytest.mark.parametrize("parts", [1, 2, 13])
def test_history_numbering_does_not_depend_on_partitions(spark, sf_small, parts):
    feed, accounts = read_table(spark, sf_small, "transaction_feed"), read_table(spark, sf_small, "accounts")
    rows = TX.history_rows(feed, accounts)
    a = number_within_groups(rows, ["account_number"], ["load_order"], name="seq", partitions=parts)
    b = number_within_groups(rows, ["account_number"], ["load_order"], name="seq", partitions=6)
    assert a.select("row_id", "seq").exceptAll(b.select("row_id", "seq")).count() == 0
