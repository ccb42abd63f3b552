"""Vector codes against plain k-means in Python's integers."""

import hashlib
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from tillpoint.llm.vector_codes import encode_vectors


def plain(rows, parts, n_entries, rounds):
    """The same result by comparing every part with every entry."""
    kept = [(i, [math.floor(4096 * float(x)) for x in v], label) for i, v, label in rows]
    width = len(kept[0][1]) // parts
    cut = [[v[p * width : (p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    first = sorted(range(len(kept)), key=lambda r: kept[r][0])[:n_entries]
    books = [[cut[r][p] for r in first] for p in range(parts)]
    nearest = lambda part, book: min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))
    for _ in range(rounds):
        for p, book in enumerate(books):
            members = defaultdict(list)
            for row in cut:
                members[nearest(row[p], book)[1]].append(row[p])
            books[p] = [[sum(c) // len(members[i]) for c in zip(*members[i])] if i in members else e for i, e in enumerate(book)]
    found = [[nearest(row[p], books[p]) for p in range(parts)] for row in cut]
    by_label = defaultdict(int)
    for (_, _, label), each in zip(kept, found):
        by_label[label] += sum(d for d, _ in each)
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {
        (i, "".join(f"{e:02x}" for _, e in each), sum(d for d, _ in each), by_label[label], digest)
        for (i, _, label), each in zip(kept, found)
    }


@pytest.mark.parametrize("number, spread, grid", [("float", 0.3, 0), ("double", 0.01, 0), ("float", 2.0, 0.5), ("double", 2e4, 0)])
def test_equals_plain_k_means(spark, number, spread, grid):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8)) * spread
    x = centres[rng.integers(12, size=400)] + rng.normal(size=(400, 8)) * spread / 5
    x = np.round(x / grid) * grid if grid else x  # a grid makes equal distances and repeated vectors
    x = x.astype("f4" if number == "float" else "f8")
    rows = [(3 * i + 1, v.tolist(), random.Random(i).choice([None, "a", "b"])) for i, v in enumerate(x)]
    odd = [(0, None, "a"), (2, [1.0] * 7 + [None], "a"), (5, [math.nan] * 8, "b"), (6, [math.inf] + [0.0] * 7, "b"), (8, [], None), (9, [1.0] * 7, "a"), (900, [1.0] * 16, "a")]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], f"key long, v array<{number}>, kind string, code string").repartition(7)
    got = encode_vectors(table, "key", "v", "kind", parts=4, n_entries=10, rounds=4).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == plain(rows, 4, 10, 4)


def test_few_repeated_and_no_vectors(spark):
    schema = "key long, v array<float>, kind int"
    table = spark.createDataFrame([(1, [1.0, 2.0], 1), (1, [1.0, 2.0], 1), (None, [3.0, 4.0], None)], schema)
    got = encode_vectors(table, "key", "v", "kind", parts=2).collect()
    assert len(got) == 3 and {r.error for r in got} == {0} and {r.code for r in got if r.vec_id == 1} == {"0000"}
    assert encode_vectors(spark.createDataFrame([(1, None, 1)], schema), "key", "v", "kind").count() == 0
    huge = spark.createDataFrame([(i, [x] * 8, 1) for i, x in enumerate([3e38, -3e38, 1.0])], schema)
    assert all(0 <= r.error <= r.label_error < 2**63 for r in encode_vectors(huge, "key", "v", "kind", n_entries=2).collect())
