"""Minimum bin slack packing of context windows, planned from a histogram of lengths.

Each window starts with the longest remaining piece and is filled with the subset of the others that
minimizes slack (Fleszar and Hindi, "New heuristics for one-dimensional bin-packing", 2002). Each
pattern is reused while enough pieces remain, so runtime depends on the capacity and is nearly
independent of the number of pieces.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class PackingPattern:
    """A pattern of `pieces[length]` pieces of each length, repeated `windows` times."""

    pieces: Counter
    windows: int


def plan_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[PackingPattern]:
    """Yield patterns that together use exactly `histogram[length]` pieces of each length."""
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining := {length: count for length, count in remaining.items() if count}:
        longest = next(iter(remaining))
        pieces = find_closest_fill(
            remaining | {longest: remaining[longest] - 1}, capacity - longest
        )
        pieces[longest] += 1
        n_windows = min(remaining[length] // count for length, count in pieces.items())
        for length, count in pieces.items():
            remaining[length] -= n_windows * count
        yield PackingPattern(pieces, n_windows)


def find_closest_fill(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the piece counts by length whose total is closest to `capacity` without exceeding it.

    Solves bounded subset sum with a bitset: bit `s` is set if the pieces considered so far can sum
    to `s`. Each length is split into groups of 1, 2, 4, ... pieces, which can form any count.
    Lengths that come earlier in `available` are preferred.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in available.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            history.append((reachable, length, group_size))
            reachable |= reachable << group_size * length & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for prev_reachable, length, group_size in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= group_size * length
    return selected
