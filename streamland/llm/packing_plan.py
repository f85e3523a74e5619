"""Where pieces of each length go in sequences of fixed capacity, decided on their counts alone.

There are at most as many lengths as the capacity, so the plan needs no more
memory for a billion pieces than for a thousand.  Sequences filled alike form a
run; a plan entry says that pieces ``first_rank`` and on of one length take the
same place in consecutive sequences of a run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Run:
    """``count`` sequences with ``free`` tokens left and equal contents: (length, first rank) pairs."""

    count: int
    free: int
    contents: list[tuple[int, int]] = field(default_factory=list)

    def split(self, at: int) -> tuple[Run, Run]:
        """The first ``at`` sequences, and the others."""
        later = [(length, rank + at) for length, rank in self.contents]
        return Run(at, self.free, self.contents), Run(self.count - at, self.free, later)


def linear_groups(counts: np.ndarray, smallest: int, groups: int) -> list[list[int]]:
    """Lengths of at least ``smallest``, longest first, in groups of about equal numbers of pieces."""
    lengths = [length for length in range(len(counts) - 1, smallest - 1, -1) if counts[length]]
    share, found, held = sum(int(counts[x]) for x in lengths) / groups, [], 0.0
    for length in lengths:
        if not found or held >= share * len(found):
            found.append([])
        found[-1].append(length)
        held += int(counts[length])
    return found


def fullest(capacity: int, sizes: list[int], left: list[int]) -> list[int]:
    """How many of each size, none more than ``left``, fill ``capacity`` best (larger sizes first)."""
    last = np.full(capacity + 1, -1)  # the size that first reached each sum
    reached = np.zeros(capacity + 1, bool)
    reached[0] = True
    for number, size in enumerate(sizes):
        if size > capacity:
            continue
        fresh = reached
        for _ in range(min(left[number], capacity // size)):
            moved = np.zeros_like(reached)
            moved[size:] = fresh[:-size]
            fresh = moved & ~reached
            if not fresh.any():
                break
            last[fresh] = number
            reached = reached | fresh
        if reached[capacity]:
            break
    used, at = [0] * len(sizes), int(np.flatnonzero(reached)[-1])
    while at:
        used[last[at]] += 1
        at -= sizes[last[at]]
    return used


def pack_large(counts: np.ndarray, capacity: int, smallest: int, groups: int) -> list[Run]:
    """Pack the long pieces: choose fillings for rounded-up lengths, then put actual pieces in.

    Each group counts as its longest piece while fillings are chosen, so any
    piece of the group fits where the group was planned.
    """
    grouped = linear_groups(counts, smallest, groups)
    sizes = [lengths[0] for lengths in grouped]
    left = [sum(int(counts[x]) for x in lengths) for lengths in grouped]
    queues = [[(length, 0, int(counts[length])) for length in reversed(lengths)] for lengths in grouped]

    def take(group: int, number: int) -> list[tuple[int, int, int]]:
        """The next pieces of a group, as (length, first rank, number) stretches."""
        taken = []
        while number:
            length, rank, there = queues[group].pop()
            now = min(number, there)
            taken.append((length, rank, now))
            if there > now:
                queues[group].append((length, rank + now, there - now))
            number -= now
        return taken

    runs = []
    for first in range(len(sizes)):
        while left[first]:
            left[first] -= 1
            filling = fullest(capacity - sizes[first], sizes, left)
            left[first] += 1
            filling[first] += 1
            times = min(left[group] // used for group, used in enumerate(filling) if used)
            columns = []
            for group, used in enumerate(filling):
                left[group] -= used * times
                columns += [take(group, times) for _ in range(used)]
            while columns[0]:
                alike = min(column[0][2] for column in columns)
                contents = [column[0][:2] for column in columns]
                runs.append(Run(alike, capacity - sum(length for length, _ in contents), contents))
                for column in columns:
                    length, rank, there = column.pop(0)
                    if there > alike:
                        column.insert(0, (length, rank + alike, there - alike))
    return runs


def pack_small(runs: list[Run], counts: np.ndarray, capacity: int, smallest: int) -> list[Run]:
    """Add the pieces shorter than ``smallest``, longest first, each where least room is left over."""
    by_free: list[list[Run]] = [[] for _ in range(capacity + 1)]
    for run in runs:
        by_free[run.free].append(run)
    for length in range(min(smallest, len(counts)) - 1, 0, -1):
        rank, left, free = 0, int(counts[length]), length
        while left:
            while free <= capacity and not by_free[free]:
                free += 1
            if free > capacity:
                each = capacity // length
                by_free[capacity].append(Run(-(-left // each), capacity))
                free = capacity
            run, each = by_free[free].pop(), free // length
            if run.count * each > left:  # fill whole sequences, then one in part
                each = min(each, left)
                run, rest = run.split(left // each)
                if rest.count:
                    by_free[free].append(rest)
            run.contents = run.contents + [(length, rank + turn * run.count) for turn in range(each)]
            run.free -= each * length
            by_free[run.free].append(run)
            rank += each * run.count
            left -= each * run.count
    return [run for level in by_free for run in level]


def packing_plan(counts: np.ndarray, capacity: int, groups: int = 512, smallest: int | None = None) -> np.ndarray:
    """Plan entries for ``counts[length]`` pieces of each length up to ``capacity``.

    Columns: length, first rank, first sequence, offset in the sequence; in the
    order of length and rank.  ``smallest`` is where long pieces begin, by
    default an eighth of the capacity.
    """
    smallest = max(1, capacity // 8 if smallest is None else smallest)
    entries, sequence = [], 0
    for run in pack_small(pack_large(counts, capacity, smallest, groups), counts, capacity, smallest):
        offset = 0
        for length, rank in run.contents:
            entries.append((length, rank, sequence, offset))
            offset += length
        sequence += run.count
    return np.array(sorted(entries), np.int64).reshape(-1, 4)
