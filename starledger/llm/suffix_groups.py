"""Suffix arrays of many short texts at once, built group by group in linear time.

Suffixes start in groups by their first symbol. From the highest group down, each member points to
the nearest suffix before it that lies in a lower group. A suffix that members of the group point to begins
with what it had so far, followed by once the group's string per pointer; so it moves up, out of
its group and into one just above, the more pointers the higher. At the end the suffixes of a group
share their Lyndon prefix, and one walk along the pointers puts all of them in order. Nothing is
renamed and no smaller text is sorted on the way.

The texts are independent of each other. Every step treats one group of each text, so that numpy has
thousands of members to work on at a time.
"""

from __future__ import annotations

import numpy as np


def ragged(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``sizes`` of them, end to end."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _grouped(symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(previous smaller suffix or -1, first place of the suffix's group) after all groups are split."""
    n = len(symbols)
    text = np.repeat(np.arange(len(starts)), sizes)
    order = np.lexsort((symbols, text))  # places of a text are those of its symbols
    new = np.append(True, (symbols[order[1:]] != symbols[order[:-1]]) | (text[order[1:]] != text[order[:-1]]))
    first = np.flatnonzero(new)
    place, group = np.empty(n, np.int64), np.empty(n, np.int64)
    place[order] = np.arange(n)
    group[order] = np.repeat(first, np.diff(np.append(first, n)))
    first_of, last_of = np.zeros(n, np.int64), np.zeros(n, np.int64)  # by a group's last and first place
    last_of[first] = np.append(first[1:], n) - 1
    first_of[last_of[first]] = first

    floor = starts[text]
    before = np.full(n, -1, np.int64)
    top = starts + sizes - 1  # last place of each text's highest group that is still to do
    todo = np.flatnonzero(sizes > 0)
    while len(todo):
        low = first_of[top[todo]]
        members = order[ragged(low, top[todo] - low + 1)]
        top[todo] = low - 1
        todo = todo[low > starts[todo]]

        # Higher groups are done: jump along their pointers, then along those inside the group.
        own, least, at = group[members], floor[members], members - 1
        for equal in (False, True):
            moving = np.arange(len(members))
            while len(moving):
                there = at[moving]
                inside = there >= least[moving]
                level = group[np.where(inside, there, 0)]
                moving = moving[inside & ((level == own[moving]) if equal else (level > own[moving]))]
                at[moving] = before[at[moving]]
            before[members] = at = np.where(at < least, -1, at)

        target = np.sort(at[at >= 0])
        if not len(target):
            continue
        edge = np.flatnonzero(np.append(True, target[1:] != target[:-1]))
        target, pointers = target[edge], np.diff(np.append(edge, len(target)))
        old = group[target]
        by = np.lexsort((pointers, old))
        target, pointers, old = target[by], pointers[by], old[by]
        # The suffixes that leave a group take its last places, those with most pointers the very last.
        leaves = np.append(True, old[1:] != old[:-1])
        group_first = np.flatnonzero(leaves)
        moved = np.diff(np.append(group_first, len(old)))
        old_group, old_last = old[group_first], last_of[old[group_first]]
        places = ragged(old_last - moved + 1, moved)
        was = place[target]
        vacated, taken = np.setdiff1d(was, places, assume_unique=True), np.setdiff1d(places, was, assume_unique=True)
        staying = order[taken]
        order[vacated], place[staying] = staying, vacated
        order[places], place[target] = target, places
        stays = old_last - moved >= old_group
        last_of[old_group[stays]] = (old_last - moved)[stays]
        first_of[(old_last - moved)[stays]] = old_group[stays]
        new = np.flatnonzero(leaves | np.append(True, pointers[1:] != pointers[:-1]))
        size = np.diff(np.append(new, len(old)))
        group[target] = np.repeat(places[new], size)
        last_of[places[new]] = places[new] + size - 1
        first_of[places[new] + size - 1] = places[new]
    return before, group


def suffix_arrays(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For texts that lie end to end, the suffixes of each in ascending order, as positions in ``symbols``.

    The last symbol of every text has to be smaller than all others of that text.
    """
    sizes = np.asarray(sizes, np.int64)
    starts = np.cumsum(sizes) - sizes
    before, head = _grouped(symbols, starts, sizes)
    group = head.copy()
    free = np.arange(len(symbols))  # the next free place of the group that starts here
    order = np.full(len(symbols), -1, np.int64)
    placed = np.zeros(len(symbols), bool)
    todo = np.flatnonzero(sizes > 0)
    ends = starts + sizes - 1
    order[starts[todo]], placed[ends[todo]] = ends[todo], True
    step = 0
    while len(todo):
        at = order[starts[todo] + step] - 1
        least = starts[todo]
        while len(at):
            inside = at >= least
            inside[inside] = ~placed[at[inside]]
            at, least = at[inside], least[inside]
            to = free[group[at]]
            order[to], placed[at] = at, True
            free[group[at]] = to + 1
            at = before[at]
        step += 1
        todo = todo[sizes[todo] > step]
    return order
