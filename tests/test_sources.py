"""File readers: transaction files by extension and header name, the order CSV, text logs.

All files here are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from tillpoint.sources import sales_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_orders_csv_by_header_and_strict_date(spark, scratch_dir):
    cols = list(sales_csv.ORDER_TYPES)
    order = list(reversed(cols))
    row = {"customer_id": "7", "age": "30", "gender": "", "loyalty_member": "No", "product_type": "Laptop",
           "sku": "S", "rating": "3", "order_status": "Completed", "payment_method": " PayPal\t",
           "total_price": "10.5", "unit_price": "10.5", "quantity": "1", "purchase_date": "2024-02-29",
           "shipping_type": "Express", "addons_purchased": "Cable, Cable", "addon_total": "2.0"}
    _write(f"{scratch_dir}/ok.csv", ",".join(order) + "\n" + ",".join(f'"{row[c]}"' if row[c] else "" for c in order) + "\n")
    got = sales_csv.read_orders_csv(spark, f"{scratch_dir}/ok.csv").collect()[0]
    assert got.customer_id == 7 and got.gender is None and got.payment_method == " PayPal\t"
    assert str(got.purchase_date) == "2024-02-29" and got.addon_total == 2.0
    row["purchase_date"] = "2024-02-30"
    _write(f"{scratch_dir}/bad.csv", ",".join(order) + "\n" + ",".join(f'"{row[c]}"' if row[c] else "" for c in order) + "\n")
    with pytest.raises(Exception, match="purchase_date does not parse"):
        sales_csv.read_orders_csv(spark, f"{scratch_dir}/bad.csv").collect()


def test_committed_writes_never_duplicate(spark, scratch_dir):
    from tillpoint.sources import commits
    from tillpoint.streaming import sinks
    table = f"{scratch_dir}/table"
    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    sinks.write_batch(df, table, 0)
    sinks.write_batch(df, table, 0)  # a replayed batch that already committed adds nothing
    df.write.parquet(f"{table}/batch_id=1/attempt=00000000000000000000-orphan")  # an attempt that never committed
    got = sinks.read_batches(spark, table, "k int, v string, batch_id int")
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", 0), (2, "b", 0)]
    with pytest.raises(RuntimeError, match="another writer"):
        commits.commit(spark, table, "batch_id=0", commits.new_attempt())


def test_new_output_replaces_earlier_output(spark, scratch_dir):
    from tillpoint.sources import commits
    out, df = f"{scratch_dir}/out", spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    commits.replace_folder(spark, out, df.where("k = 1").write.parquet)
    commits.replace_folder(spark, out, df.where("k = 2").write.parquet)
    assert [tuple(r) for r in spark.read.parquet(out).collect()] == [(2, "b")]
    assert [spark.read.parquet(f"{scratch_dir}/{f}").count() for f in os.listdir(scratch_dir) if "replaced" in f] == [1]
    _write(f"{scratch_dir}/own/notes.txt", "not an output")
    with pytest.raises(FileExistsError):
        commits.replace_folder(spark, f"{scratch_dir}/own", df.write.parquet)
    assert os.listdir(f"{scratch_dir}/own") == ["notes.txt"]


def test_bad_date_of_a_cancelled_order_fails(spark, scratch_dir):
    from tillpoint.plans.export_jobs import prepare_sales
    cols = list(sales_csv.ORDER_TYPES)
    line = lambda status, date: ",".join({"order_status": status, "purchase_date": date}.get(c, "1") for c in cols) + "\n"
    good = ",".join(cols) + "\n" + line("Completed", "2024-02-29") + line("Cancelled", "2024-02-28")
    _write(f"{scratch_dir}/good.csv", good)
    _write(f"{scratch_dir}/bad.csv", good + line("Cancelled", "2024-02-30"))
    assert [str(r.purchase_date) for r in prepare_sales(spark, f"{scratch_dir}/good.csv", f"{scratch_dir}/p").collect()] == ["2024-02-29"]
    with pytest.raises(Exception, match="purchase_date does not parse"):
        prepare_sales(spark, f"{scratch_dir}/bad.csv", f"{scratch_dir}/p")


def test_command_line_job_names():
    from tillpoint.jobs import table_jobs
    jobs = table_jobs()
    assert {"purchase_funnel", "replay_ledger", "revenue_by_product", "validate_plates"} <= set(jobs)
    assert "read_table" not in jobs and "build_sales_report" not in jobs


def test_line_breaks_inside_quoted_orders(spark, scratch_dir):
    row = {c: "1" for c in sales_csv.ORDER_TYPES} | {"purchase_date": "2024-02-29", "addons_purchased": '"Case,\nCable"', "addon_total": "7.5"}
    _write(f"{scratch_dir}/o.csv", ",".join(row) + "\n" + ",".join(row.values()) + "\n")
    got = sales_csv.read_orders_csv(spark, f"{scratch_dir}/o.csv").collect()
    assert [(r.addons_purchased, r.addon_total) for r in got] == [("Case,\nCable", 7.5)]
