"""Near copies against all pairs compared in Python."""

import random
import re
from itertools import combinations

from pyspark.sql import functions as F

from tillpoint.llm import components
from tillpoint.llm.components import connected_components
from tillpoint.llm.near_copies import near_copies
from tillpoint.llm.storage import SavedTables


def sets(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def least_reachable(nodes, edges):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_components(spark):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)]
    nodes = {n for a, b in edges if a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == len(nodes)
    assert dict(map(tuple, got)) == {n: c for n, c in least_reachable({x for e in edges for x in e}, edges).items() if n in nodes}


def test_components_of_a_graph_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 10, raising=False)
    test_components(spark)


def test_groups_equal_all_pairs(documents, odd_texts):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    shared = " ".join(rng.choices(words, k=60))
    texts = list(odd_texts)
    for group in range(12):
        base = rng.choices(words, k=rng.choice([4, 12, 60, 200, 400]))
        for copy in range(rng.randint(1, 25)):
            edited = [rng.choice(words) if rng.random() < rng.choice([0, 0.01, 0.04]) else w for w in base]
            texts.append(" ".join(edited) if copy % 3 else " ".join(edited).upper())
        texts.append(shared + " " + " ".join(rng.choices(words, k=90)))
    rng.shuffle(texts)
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    found = [sets(t) for t in texts]
    edges = [(a, b) for a, b in combinations(range(len(texts)), 2) if found[a] and 100 * len(found[a] & found[b]) >= 75 * len(found[a] | found[b])]
    least = least_reachable(range(len(texts)), edges)
    got = {r.doc_id: r for r in near_copies(documents(rows)).collect()}
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in enumerate(found)}
    assert {i: r.component_id for i, r in got.items()} == least
    assert all(r.kept == (i == least[i]) for i, r in got.items())


def test_repeated_and_missing_ids_and_empty_table(documents):
    rows = [(5, "a b c d e f", "s"), (5, "a b c d e f", "s"), (None, "a b c d e f", "s"), (None, None, "s"), (7, "", "s")]
    got = sorted(((r.doc_id, r.component_id, r.kept) for r in near_copies(documents(rows)).collect()), key=str)
    assert got == sorted([(5, 5, True), (5, 5, True), (None, 5, False), (None, None, True), (7, 7, True)], key=str)
    assert near_copies(documents([])).count() == 0


def test_members_that_only_meet_in_one_crowded_bucket(documents, monkeypatch):
    monkeypatch.setattr("tillpoint.llm.near_copies._chunk_keys", lambda: F.array(F.lit(1).cast("long")))
    text = lambda i: " ".join(f"w{i}_{n}" for n in range(100))
    rows = [(i, text(i % 10) + (" end" if i >= 10 else ""), "s") for i in range(20)]
    rows += [(i, text(i), "s") for i in (-1, 99)]
    got = near_copies(documents(rows)).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i % 10 if 0 <= i < 20 else i for i, _, _ in rows}


def test_document_that_joins_two_leaders(spark, documents, monkeypatch):
    monkeypatch.setattr("tillpoint.llm.near_copies._chunk_keys", lambda: F.array(F.lit(1).cast("long")))
    ids = spark.createDataFrame([(i,) for i in [*range(-5, 10), *range(90, 96)]], "id long").orderBy(F.xxhash64("id"))
    ids = [r.id for r in ids.collect()]
    first = next(i for i in ids if 0 <= i < 10)  # leads by its hash, as the largest id does by being as common as all
    ids = ids[ids.index(first) :]
    joint = next(i for i in ids[1:] if 0 <= i < 10)
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = {i: run(f"w{i}_", 100) for i in ids}
    texts[first], texts[max(ids)] = run("a", 30) + " " + texts[joint], texts[joint] + " " + run("b", 10)
    got = {r.doc_id: r.component_id for r in near_copies(documents([(i, t, "s") for i, t in texts.items()])).collect()}
    group = {joint, first, max(ids)}
    assert got == {i: min(group) if i in group else i for i in texts}


def test_pairs_compared_grow_with_the_texts_of_a_group(documents, monkeypatch):
    written, save = [], SavedTables.save

    def counted(self, df):
        table = save(self, df)
        written.append((table.columns, table.count()))
        return table

    monkeypatch.setattr(SavedTables, "save", counted)
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=200)
    edited = lambda edits: " ".join(rng.choice(words) if i in edits else w for i, w in enumerate(base))
    texts = [edited(set(rng.sample(range(200), k=rng.choice([1, 2, 4, 5, 6, 7])))) for _ in range(200)]
    found = [sets(t) for t in texts]
    edges = [(a, b) for a, b in combinations(range(200), 2) if 100 * len(found[a] & found[b]) >= 75 * len(found[a] | found[b])]
    got = near_copies(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.component_id for r in got} == least_reachable(range(200), edges)
    pairs = [n for columns, n in written if columns[:2] == ["a", "b"]]
    assert pairs and max(pairs) <= 2 * len(texts)
