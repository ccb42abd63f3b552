"""Suffix arrays by linear grouping, for sequences of non-negative integers."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence


def suffix_array(text: Sequence[int]) -> list[int]:
    """The starts of all suffixes of ``text`` in ascending order; a suffix comes before those that continue it.

    First, suffixes are grouped by their Lyndon prefixes. Groups start as those of equal first symbols and are taken in
    descending order. Each suffix points to the nearest one before it in a smaller group; pointed-to suffixes have a
    longer Lyndon prefix than the rest of their group and split off behind it, more often pointed to last. Then each
    suffix that is placed, from the least on, places those before it along their pointers, each at the front of its
    group. Neither step renames or sorts recursively.
    """
    n = len(text)
    members = defaultdict(list)
    for i, symbol in enumerate(text):
        members[symbol].append(i)
    group, start = [0] * n, 0  # a group's name is the place of its first suffix
    for symbol in sorted(members):
        for i in members[symbol]:
            group[i] = start
        start += len(members[symbol])
    of_group = {group[own[0]]: set(own) for own in members.values()}
    before = [-1] * n
    for name in range(n - 1, -1, -1):
        if name not in of_group:
            continue
        pointed = Counter()
        for i in sorted(of_group[name]):
            j = i - 1
            while j >= 0 and group[j] >= name:
                j = before[j]
            before[i] = j
            if j >= 0:
                pointed[j] += 1
        split = defaultdict(list)
        for j, times in pointed.items():
            split[group[j], times].append(j)
        for (old, _), moved in sorted(split.items(), key=lambda x: -x[0][1]):
            rest = of_group[old]
            if len(moved) == len(rest):
                continue
            rest.difference_update(moved)
            new = old + len(rest)
            of_group[new] = set(moved)
            for j in moved:
                group[j] = new
    order, free = [-1] * n, dict.fromkeys(of_group, 0)
    placed = bytearray(n)

    def place(j: int) -> None:
        while j >= 0 and not placed[j]:
            name = group[j]
            order[name + free[name]] = j
            free[name] += 1
            placed[j] = 1
            j = before[j]

    place(n - 1)
    for i in range(n):
        place(order[i] - 1)
    return order


def common_prefixes(text: Sequence[int], order: Sequence[int]) -> list[int]:
    """For each start, the longest common prefix of its suffix with the next smaller or larger one, whichever is longer."""
    n = len(text)
    place = [0] * n
    for i, start in enumerate(order):
        place[start] = i
    longest, h = [0] * n, 0
    for i in range(n):
        if not place[i]:
            h = 0
            continue
        j = order[place[i] - 1]
        while i + h < n and j + h < n and text[i + h] == text[j + h]:
            h += 1
        longest[i], longest[j] = max(longest[i], h), max(longest[j], h)
        h = max(h - 1, 0)
    return longest
