"""Byte-level BPE against the tiktoken library, with odd and very long texts."""

import os
import random
import sys

import numpy as np
import pytest
import tiktoken

from tillpoint.llm import byte_pairs
from tillpoint.llm.byte_pairs import RANKS_FILE, PairRanks, encode_texts, merge_long_piece, merge_pieces, read_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


@pytest.fixture(scope="module")
def expected(path):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=read_ranks(path), special_tokens={}).encode_ordinary


def test_equals_library_and_round_trip(documents, odd_texts, path, expected, monkeypatch):
    monkeypatch.setattr(byte_pairs, "DOCS_AT_ONCE", 7)
    monkeypatch.setattr(byte_pairs, "REMEMBERED", 40)
    rng = random.Random(4)
    letters = "abcdeéñßçü 's't're \n\t  \u0085\x1c\x00<|endoftext|>漢字😀१२३²..,--!?" * 2
    texts = [*odd_texts, "<|endoftext|>", "ab" * 900 + " " * 300, "the cats' they're  we'll  \n\n x", *[chr(c) * 3 for c in range(0x2000, 0x2070)]]
    texts += ["".join(rng.choices(letters, k=rng.randint(1, 90))) for _ in range(150)]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(None, "no id", "s"), (0, None, "s")]
    got = encode_texts(documents(rows), path).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id] or ""
        assert np.frombuffer(r.token_ids, "<u4").tolist() == expected(text), text[:50]
        assert bytes(r.decoded) == text.encode()
    assert encode_texts(documents([]), path).count() == 0


def test_pieces_follow_the_library_for_nearly_every_character(spark, documents, path, expected):
    """Java and the library may know different versions of Unicode; characters of both are split alike."""
    points = [c for c in range(0x3000) if chr(c).isprintable()]
    rows = [(c, f"a{chr(c)}1 {chr(c)}", "s") for c in points]
    got = encode_texts(documents(rows), path).collect()
    assert all(np.frombuffer(r.token_ids, "<u4").tolist() == expected(f"a{chr(r.doc_id)}1 {chr(r.doc_id)}") for r in got)


def test_heap_merges_in_the_same_order(path, expected):
    rng = random.Random(9)
    for _ in range(300):
        piece = "".join(rng.choices("abehnrst", k=rng.randint(1, 200)))
        assert merge_long_piece(piece.encode(), read_ranks(path)) == expected(piece)
    assert sys.getsizeof(merge_long_piece(b"a" * 100_000, read_ranks(path)))


def test_many_pieces_are_merged_together(path, expected):
    rng = random.Random(5)
    ranks = read_ranks(path)
    pieces = ["".join(rng.choices("abehnrstéß", k=rng.randint(1, 40))) for _ in range(500)]
    data = [piece.encode() for piece in pieces]
    ids = np.array([ranks[bytes([b])] for b in b"".join(data)], np.int64)
    got, piece = merge_pieces(ids, np.repeat(np.arange(len(data)), [len(d) for d in data]), PairRanks(ranks))
    assert [got[piece == i].tolist() for i in range(len(pieces))] == [expected(p) for p in pieces]
