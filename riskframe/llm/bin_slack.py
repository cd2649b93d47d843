"""Bin-pack variable-length pieces into fixed-size windows using the minimum bin slack heuristic.

The plan is built from a histogram of piece lengths, and each packing pattern is reused as often as the counts
allow. Its cost and size therefore depend on the window capacity rather than the number of pieces.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping


def find_best_fill(capacity: int, length_counts: Mapping[int, int]) -> Counter[int]:
    """Return the piece counts by length that best fill ``capacity``, preferring earlier keys of ``length_counts``.

    Solves bounded subset sum with a bitset: bit ``s`` of ``reachable`` is set if some of the pieces seen so far sum
    to ``s``. Pieces of each length are added in groups of 1, 2, 4 and so on, which can represent any count.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        remaining = min(count, capacity // length)
        group_size = 1
        while remaining:
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            remaining -= group_size
            group_size = min(2 * group_size, remaining)
        if reachable >> capacity:
            break
    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def plan_packing_patterns(
    capacity: int, length_counts: Mapping[int, int]
) -> Iterator[tuple[Counter[int], int]]:
    """Yield packing patterns covering all pieces, as (piece counts by length, number of windows) pairs.

    Each window starts with the longest remaining piece, since long pieces are the hardest to place later.
    """
    if not all(1 <= length <= capacity for length in length_counts):
        raise ValueError(f"Every piece must have between 1 and {capacity} tokens")
    remaining = +Counter(dict(sorted(length_counts.items(), reverse=True)))
    while remaining:
        longest = next(iter(remaining))
        pattern = Counter([longest]) + find_best_fill(
            capacity - longest, {**remaining, longest: remaining[longest] - 1}
        )
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        remaining -= {length: count * num_windows for length, count in pattern.items()}
        yield pattern, num_windows
