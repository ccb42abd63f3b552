"""Repeated passages against a dictionary of all 400-byte strings."""

import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from tillpoint.llm import repeated_passages
from tillpoint.llm.repeated_passages import LENGTH, remove_repeats
from tillpoint.llm.text_hashing import SubstringHasher


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("crowd", [1, 1_000])
def test_equals_all_windows(documents, odd_texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_passages, "CROWD", crowd)
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passages = [noise(n) for n in (380, 399, 400, 401, 430, 700, 1500)]
    texts = [*odd_texts, "ab" * 700, "ab" * 220, passages[5] * 2, passages[6], passages[6]]
    for _ in range(60):
        text = noise(rng.randint(0, 300))
        for p in rng.choices(passages, k=rng.randint(0, 3)):
            cut = rng.choice([0, 0, 1, 5, 40])
            text += p[cut:] + noise(rng.choice([0, 1, 200]))
        if rng.random() < 0.3 and text:
            i = rng.randrange(len(text))
            text = text[:i] + "#" + text[i + 1 :]
        texts.append(text)
    rows = [(i, t, "s") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents(rows)).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_repeated_rows_and_empty_table(documents):
    text = "".join(random.Random(1).choices("abcdefgh", k=900))
    got = remove_repeats(documents([(1, text, "s"), (1, text, "s"), (None, "x", "s")])).collect()
    assert sorted(r.n_removed for r in got) == [0, 900, 900]
    assert remove_repeats(documents([])).count() == 0


def test_common_passage_between_different_texts_is_not_left_to_one_task(documents, monkeypatch):
    in_one_task = repeated_passages._repeated_windows

    def few_pieces(pieces):
        assert pieces.groupby("shared").size().max() <= 20
        return in_one_task(pieces)

    monkeypatch.setattr(repeated_passages, "_repeated_windows", few_pieces)
    monkeypatch.setattr(repeated_passages, "CROWD", 20, raising=False)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passage = noise(700)
    texts = [noise(200) + passage[rng.choice([0, 3, 90]) :] + noise(200) for _ in range(60)]
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(documents([(i, t, "s") for i, t in enumerate(texts)])).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_crowds_cost_no_further_pass_over_all_texts(documents, monkeypatch):
    monkeypatch.setattr(repeated_passages, "CROWD", 20)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choices("abcdefgh é", k=n))
    passage = noise(700)
    docs = documents([(i, noise(200) + passage + noise(200), "s") for i in range(60)])
    read = docs.sparkSession.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    remove_repeats(docs.mapInPandas(counted, docs.schema)).collect()
    assert read.value == 3 * 60  # to find stretches, to pick the texts to compare, and to remove what repeats


def test_suffix_arrays_hold_each_piece_once(monkeypatch):
    lengths, suffix_array = [], repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda text: lengths.append(len(text)) or suffix_array(text))
    before, after = b"abcdefghijklmno", b"0123456789ABCDE"
    same, other, at_the_start = (before, after), (b"-" + before[1:], after), (before[-3:], after)
    found = lambda *rows: repeated_passages._repeated_windows(
        pd.DataFrame([(i, 100 * i, *text, 7, alone) for i, (text, alone) in enumerate(rows)], columns=["row", "first", "left", "right", "shared", "alone"])
    )
    got = found((same, True), (same, True), (same, False))
    assert got.values.tolist() == [[0, 0, 15], [1, 100, 115]] and not lengths
    got = found(*[(same, True)] * 40, (other, True), (at_the_start, True))
    assert sorted(got.values.tolist()) == [*([i, 100 * i, 100 * i + 15] for i in range(40)), [40, 4001, 4015], [41, 4100, 4103]]
    assert lengths == [32 + 32 + 20]


def test_hashes_of_all_runs_equal_those_of_each_place():
    data = np.random.default_rng(2).integers(0, 256, 500, dtype=np.uint8)
    at = np.arange(len(data) - 31)
    assert (SubstringHasher(data).runs(32) == SubstringHasher(data)(at, at + 32)).all()
