"""Graph colouring: split items into as few clash-free groups as possible.

Many small graphs are coloured at once, one task to a graph. A graph's members and
clashes are sets of bits, so testing whether an item fits a group is one operation.

Two first colourings give each item the first group it fits: one takes the items with
most clashes first, the other always the item that fits the fewest groups so far.
Then whole groups of the better one are taken in another order and filled again: items
of one group always fit together, so the number of groups never rises, and it often
falls.
"""

from __future__ import annotations

import random

ATTEMPTS = 100


def first_fit(order: list[int], clashes: list[int]) -> list[list[int]]:
    """Groups made by giving each item the first group without a clashing item."""
    groups: list[list[int]] = []
    members: list[int] = []
    for item in order:
        for n, held in enumerate(members):
            if not held & clashes[item]:
                groups[n].append(item)
                members[n] |= 1 << item
                break
        else:
            groups.append([item])
            members.append(1 << item)
    return groups


def tightest_first(clashes: list[int]) -> list[int]:
    """An order of the items: next comes the one that most groups shut out, then the
    one with most clashes. It colours a graph of two sides with two groups."""
    shut = [0] * len(clashes)
    left, order = set(range(len(clashes))), []
    while left:
        item = max(left, key=lambda i: (shut[i].bit_count(), clashes[i].bit_count(), -i))
        group = ~shut[item] & (shut[item] + 1)
        left.remove(item)
        order.append(item)
        for other in left:
            if clashes[item] >> other & 1:
                shut[other] |= group
    return order


def mutual_clashes(order: list[int], clashes: list[int]) -> int:
    """The size of a set of items that all clash: no colouring has fewer groups."""
    found = size = 0
    for item in order:
        if found & ~clashes[item] == 0:
            found |= 1 << item
            size += 1
    return size


def colour(clashes: list[int], attempts: int = ATTEMPTS) -> list[int]:
    """The group of each item, counted from 0 without gaps.

    ``clashes`` holds a set of bits per item, symmetric and without the item itself.
    The result depends on the order of the items and nothing else, and never has
    more groups than ``first_fit`` by falling number of clashes.
    """
    order = sorted(range(len(clashes)), key=lambda i: -clashes[i].bit_count())
    best = min((first_fit(o, clashes) for o in (order, tightest_first(clashes))), key=len)
    least = mutual_clashes(order, clashes)
    groups, dice = best, random.Random(0)
    for attempt in range(attempts):
        if len(best) <= least:
            break
        if attempt % 3 == 0:
            groups = groups[::-1]
        elif attempt % 3 == 1:
            groups = sorted(groups, key=len, reverse=True)
        else:
            groups = dice.sample(groups, len(groups))
        groups = first_fit([item for group in groups for item in group], clashes)
        best = min(best, groups, key=len)
    found = [0] * len(clashes)
    for n, group in enumerate(best):
        for item in group:
            found[item] = n
    return found
