"""Brute-force reference implementations of algorithms that cannot be expressed in SQL."""

import re
from collections import defaultdict
from itertools import combinations


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def find_nearest(text: str, targets, max_distance: int) -> tuple:
    """Return the nearest target and its edit distance, or (None, None) if none is close enough."""
    candidates = [
        (edit_distance(text, t), t)
        for t in targets
        if abs(len(t) - len(text)) <= max_distance
    ]
    distance, target = min(candidates, default=(max_distance + 1, None))
    return (target, distance) if distance <= max_distance else (None, None)


def is_one_typo_apart(a: str, b: str) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    return a[1:] == b[1:] or a[1:] == b or a == b[1:] or a[1::-1] + a[2:] == b


def components(nodes, edges) -> set[frozenset]:
    component = {node: {node} for node in nodes}
    for a, b in edges:
        if component[a] is not component[b]:
            component[a] |= component[b]
            component.update(dict.fromkeys(component[b], component[a]))
    return set(map(frozenset, component.values()))


def find_typo_clusters(texts) -> set[frozenset]:
    return components(
        texts, (pair for pair in combinations(texts, 2) if is_one_typo_apart(*pair))
    )


def groups(assignments) -> set[frozenset]:
    """Group (member, label) pairs by label and return the member sets."""
    members = defaultdict(set)
    for member, label in assignments:
        members[label].add(member)
    return set(map(frozenset, members.values()))


def rule_applies(text: str, pattern: str, low: str, high: str | None) -> bool:
    regex = ".*".join(map(re.escape, pattern.lower().split("%")))
    in_range = low.lower() <= text and (high is None or text < high.lower())
    return in_range and re.fullmatch(regex, text, re.DOTALL) is not None
