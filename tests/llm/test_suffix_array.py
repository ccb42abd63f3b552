"""Suffix arrays against sorting, on texts with many repeats."""

import random

from tillpoint.llm.suffix_array import common_prefixes, suffix_array


def test_equals_sorted_suffixes():
    rng = random.Random(6)
    texts = [[], [1], [0] * 50, [1, 0] * 30, [0, 1, 1] * 20]
    texts += [rng.choices(range(rng.randint(1, 5)), k=rng.randint(1, 80)) for _ in range(1500)]
    for text in texts:
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        assert suffix_array(text) == expected, text
        longest = common_prefixes(text, expected)
        for i in range(len(text)) if len(text) < 30 else ():
            common = lambda j: next((k for k in range(len(text)) if text[i + k : i + k + 1] != text[j + k : j + k + 1] or i + k >= len(text)), 0)
            assert longest[i] == max((common(j) for j in range(len(text)) if j != i), default=0)
