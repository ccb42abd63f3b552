"""Licence phrases against a search in Python, and licence notices with inserted and missing words."""

import re

from tillpoint.llm.licences import PHRASES, TEMPLATES, WORD, scan_licences


def words(text):
    return re.findall(WORD, (text or "").lower())


def places(text):
    w = words(text)
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
    return sorted(found)


def test_phrases_and_notices(documents, odd_texts):
    mit = TEMPLATES["mit-text"]
    texts = [
        *odd_texts,
        "All rights reserved. ALL  Rights\nReserved; cc-by and CC BY. all rights all rights reserved",
        "GNU General Public License, version 3. naïve cc by",
        f"{'x ' * 500} {mit} {'y ' * 500}",
        mit.replace("hereby", "").replace("obtaining", "now obtaining"),
        " ".join(mit.split()[:9]),
        "Licensed under the Apache License, Version 2.0.",
    ]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, None, "s"), (15, texts[15], "s")]
    got = scan_licences(documents(rows)).collect()
    assert len(got) == len(rows)
    for r in got:
        text = texts[r.doc_id]
        assert r.n_words == len(words(text))
        assert [(p.place, p.label) for p in r.places] == places(text)
    spans = {r.doc_id: {s.template: (s.start, s.end) for s in r.spans or []} for r in got}
    n = len(odd_texts)
    assert spans[n + 2] == {"mit-text": (500, 500 + len(mit.split()))}
    assert set(spans[n + 3]) == {"mit-text"} and not spans[n + 4] and set(spans[n + 5]) == {"apache-2.0"}
    assert not any(spans[i] for i in range(n))


def test_empty_table(documents):
    assert scan_licences(documents([])).count() == 0
