"""Suffix arrays in linear time by grouping suffixes with equal Lyndon prefixes.

First, groups of suffixes are processed from the highest to the lowest.  The nearest
position to the left of a suffix that is not processed yet holds a smaller suffix; its
group's context grows by that of the suffix, so it moves to a new group right above its
old one.  In the end each group holds the suffixes with one longest Lyndon prefix.
Then one pass in rising order places every suffix in its group, following the same
pointers to smaller suffixes, so that nothing is renamed or sorted recursively.
"""

from __future__ import annotations

import numpy as np


def suffix_array(text: bytes) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in lexicographic order; a shorter one goes first."""
    size = len(text)
    if not size:
        return np.zeros(0, np.int64)
    letters = np.frombuffer(text, np.uint8)
    present, first_group = np.unique(letters, return_inverse=True)
    group = first_group.tolist()
    members = [part.tolist() for part in np.split(np.argsort(first_group, kind="stable"), np.cumsum(np.bincount(first_group))[:-1])]
    above = [*range(1, len(present)), -1]
    below = [*range(-1, len(present) - 1)]
    live = [len(part) for part in members]

    smaller = [-1] * size  # to the left of each processed position, the nearest smaller suffix
    jump = list(range(-1, size - 1))  # shortcuts to the left past processed positions
    done = bytearray(size)
    current = len(present) - 1
    while current >= 0:
        own = [i for i in members[current] if group[i] == current] if live[current] != len(members[current]) else members[current]
        members[current] = own
        for i in own:
            done[i] = 1
        pointed: dict[int, int] = {}
        for i in own:
            left = jump[i]
            while left >= 0 and done[left]:
                left = jump[left]
            step = i
            while step != left:  # positions on the way learn the shortcut, so that later walks are short
                following = jump[step]
                jump[step] = left
                step = following
            smaller[i] = left
            if left >= 0:
                pointed[left] = pointed.get(left, 0) + 1
        if pointed:
            most = max(pointed.values())
            by_count: list[list[int]] = [[] for _ in range(most + 1)]
            if most == 1:
                by_count[1] = list(pointed)
            else:
                for left, count in pointed.items():
                    by_count[count].append(left)
            for count in range(most, 0, -1):
                moved: dict[int, int] = {}
                for left in by_count[count]:
                    old = group[left]
                    new = moved.get(old)
                    if new is None:
                        new = moved[old] = len(members)
                        members.append([])
                        live.append(0)
                        upper = above[old]
                        above.append(upper)
                        below.append(old)
                        above[old] = new
                        if upper >= 0:
                            below[upper] = new
                    members[new].append(left)
                    live[new] += 1
                    live[old] -= 1
                    group[left] = new
        current = below[current]

    order = [0] * len(members)
    place, at = 0, 0
    while at >= 0:
        order[at] = place
        place += live[at]
        at = above[at]
    found, placed = [-1] * size, bytearray(size)
    for rank in range(-1, size):
        suffix = (found[rank] if rank >= 0 else size) - 1
        while suffix >= 0 and not placed[suffix]:
            placed[suffix] = 1
            own_group = group[suffix]
            found[order[own_group]] = suffix
            order[own_group] += 1
            suffix = smaller[suffix]
    return np.asarray(found)
