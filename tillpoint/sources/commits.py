"""Outputs that appear only when they are complete, without deleting anything.

Batches are written once: each attempt has its own ``attempt=<id>`` folder, and
a marker file for the batch, ``_commits/<batch>``, names the attempt that
counts. It is created last, and by one writer only. A stopped attempt is never
read; a retry writes a new one.

Outputs that are replaced run after run are plain folders. The new folder is
complete before it takes the place of the earlier one, which is set aside.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (none when it is missing)."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def new_attempt() -> str:
    """A sortable, unique attempt id: creation time first, then a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def committed_attempt(spark: SparkSession, base: str, key: str) -> str | None:
    """The attempt of ``key`` that counts, if one was committed."""
    p, fs = _fs(spark, f"{base}/_commits/{key}")
    if not fs.exists(p):
        return None
    marker = fs.open(p)
    try:
        return marker.readLine() or None  # empty: its writer stopped before it named the attempt
    finally:
        marker.close()


def commit(spark: SparkSession, base: str, key: str, attempt: str) -> None:
    """Make ``attempt`` the one that counts for ``key``; fails if another one does already."""
    winner = committed_attempt(spark, base, key)
    if winner is not None:
        raise RuntimeError(f"{key} was committed by another writer: {winner}")
    p, fs = _fs(spark, f"{base}/_commits/{key}")
    marker = fs.create(p, bool(fs.exists(p)))  # without leave to overwrite, only one of two writers succeeds
    marker.writeBytes(attempt)
    marker.close()


def write_committed(spark: SparkSession, base: str, key: str, write: Callable[[str], None]) -> str:
    """Write one attempt of ``key`` with ``write(path)`` and commit it; returns its path."""
    attempt = new_attempt()
    path = f"{base}/{key}/attempt={attempt}"
    write(path)
    commit(spark, base, key, attempt)
    return path


def replace_folder(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Write the folder ``path`` with ``write(folder)``, in place of earlier output; returns ``path``.

    Earlier output is kept beside it as ``<path>.replaced-<id>``. A folder without the ``_SUCCESS`` file of a finished
    job isn't earlier output: it stays where it is, and the call fails.
    """
    path, attempt = path.rstrip("/"), new_attempt()
    if exists(spark, path) and not exists(spark, f"{path}/_SUCCESS"):
        raise FileExistsError(f"not the output of an earlier run: {path}")
    write(f"{path}.new-{attempt}")
    (target, fs), (fresh, _), (aside, _) = (_fs(spark, path + end) for end in ("", f".new-{attempt}", f".replaced-{attempt}"))
    if fs.exists(target) and not fs.rename(target, aside):
        raise RuntimeError(f"cannot set aside {path}")
    if not fs.rename(fresh, target):
        raise RuntimeError(f"cannot move the new output to {path}")
    return path
