"""The source mix: targets against repeated resharing, budgets, epochs and odd rows."""

import random
import re
from collections import defaultdict

import pytest

from tillpoint.llm.source_mixing import mix_sources

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reshared(sizes, weights=(5, 2, 1), volume=1.5, limit=2.0):
    """Share by weight, cap, and reshare the excess until no target is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free = {}, set(names)
    left = volume * sum(sizes.values())
    while free:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > limit * sizes[s]}
        if not over:
            return target | share
        for s in over:
            target[s] = limit * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_budgets(documents):
    rng = random.Random(5)
    rows = []
    for i in range(3000):
        source = rng.choice(["a", "a", "a", "b", "c", "d", "é", None, "Z"])
        rows.append((i, " ".join("w" * rng.randint(1, 8) for _ in range(rng.randint(0, 40))), source))
    rows += [(9001, None, "a"), (9002, "", "only empty"), (9003, "two words", "tiny"), (7, "again", "a"), (7, "again", "a")]
    sizes, largest = defaultdict(int), 0
    for _, text, source in rows:
        n = len(WORD.findall(text or ""))
        sizes[source] += n
        largest = max(largest, n)
    targets = reshared(sizes)
    got = mix_sources(documents(rows)).selectExpr("doc.*", "size as n", "source_size", "target", "taken").collect()
    assert len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.n == len(WORD.findall(r.text or "")) and r.taken <= 2 * r.n
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(targets[r.source])
        taken[r.source] += r.taken
    assert all(abs(taken[s] - targets[s]) <= largest for s in sizes)


def test_same_result_again_and_empty_table(documents):
    rows = [(i, "some words here " * (i % 5), f"s{i % 3}") for i in range(200)]
    one = {(r.doc.doc_id, r.taken) for r in mix_sources(documents(rows)).collect()}
    two = {(r.doc.doc_id, r.taken) for r in mix_sources(documents(rows[::-1])).collect()}
    assert one == two
    assert mix_sources(documents([])).count() == 0
