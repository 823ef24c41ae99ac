"""Linear-time suffix sorting by grouping suffixes on their Lyndon prefixes."""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in lexicographic order.

    First, suffixes are grouped by their longest Lyndon prefix. Groups start as single bytes
    and are visited from the highest down. Each suffix of a group points to the nearest one
    before it in a lower group, whose own prefix the group's prefix extends; so the suffixes
    pointed to move to new groups right above their old one, the more repeats the higher.
    A group is named by where its suffixes start in the result.

    Then suffixes are emitted from the smallest up. What follows a suffix's Lyndon prefix decides
    its place in its group, so each emitted suffix settles those that end their prefix at it.
    """
    n = len(text)
    members: dict[int, list[int]] = {}
    for i, byte in enumerate(text):
        members.setdefault(byte, []).append(i)
    group, size, start = [0] * n, [0] * n, 0
    for byte in sorted(members):
        for i in members[byte]:
            group[i] = start
        size[start] = len(members[byte])
        start += size[start]
    members = {group[own[0]]: own for own in members.values()}
    before = [-1] * n
    for current in range(n - 1, -1, -1):
        own = members.pop(current, None)
        if own is None:
            continue
        repeats: dict[int, int] = {}
        for i in own:
            if group[i] == current:
                j = i - 1
                while j >= 0 and group[j] >= current:
                    j = before[j]
                before[i] = j
                repeats[j] = repeats.get(j, 0) + 1
        repeats.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for j, count in repeats.items():
            moved.setdefault((group[j], count), []).append(j)
        for old, count in sorted(moved, reverse=True):
            own = moved[old, count]
            size[old] -= len(own)
            new = old + size[old]
            for j in own:
                group[j] = new
            members[new] = own
            if new != old:
                size[new] = len(own)
            else:
                size[old] = len(own)
    order, free, placed = [0] * n, list(range(n)), [False] * n
    for at in range(-1, n):
        j = (n if at < 0 else order[at]) - 1
        while j >= 0 and not placed[j]:
            placed[j] = True
            order[free[group[j]]] = j
            free[group[j]] += 1
            j = before[j]
    return order
