"""Bin packing based on a histogram of item lengths.

Items of equal length are interchangeable, so a plan lists packing patterns and the bin count for each.
Plan size and running time depend only on the capacity, not on the number of items.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A pattern shared by ``bins`` bins, with remaining capacity ``room`` and ``contents`` as (length, count) pairs."""

    room: int
    contents: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Fix the bins that provably belong to an optimal packing, then pack the rest using best-fit decreasing."""
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}")
    fixed, remaining = reduce_by_dominance(counts, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def reduce_by_dominance(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[BinPattern], dict[int, int]]:
    """Apply the Martello-Toth reduction (Discrete Applied Mathematics, 1990); return fixed bins and remaining items.

    Bin A dominates bin B if B's items can be partitioned so that each subset is no longer than a
    corresponding item of A. A bin that dominates every other feasible bin containing its first item can
    be fixed without increasing the bin count. Removing items only removes alternatives, so the pattern is
    repeated until its items run out. Passes repeat until nothing changes, as each may enable new reductions.
    """
    remaining, fixed = +Counter(counts), []
    lengths, changed = sorted(remaining), True
    while changed:
        changed = False
        for first in lengths[::-1]:
            while remaining[first]:
                remaining[first] -= 1
                residual = capacity - first
                # Three items per length are enough to evaluate bins of up to three items.
                candidates = [
                    n
                    for n in lengths[: bisect_right(lengths, residual)]
                    for _ in range(min(remaining[n], 3))
                ]
                remaining[first] += 1
                if (dominant := _find_dominant_items(candidates, residual)) is None:
                    break
                required = Counter([first, *dominant])
                bins = min(
                    remaining[length] // per_bin for length, per_bin in required.items()
                )
                remaining.subtract(
                    {length: per_bin * bins for length, per_bin in required.items()}
                )
                fixed.append(
                    BinPattern(
                        residual - sum(dominant),
                        tuple(sorted(required.items(), reverse=True)),
                        bins,
                    )
                )
                changed = True
    return fixed, dict(+remaining)


def _find_dominant_items(candidates: list[int], residual: int) -> list[int] | None:
    """Return up to two of the ascending candidates that dominate all ways to fill ``residual``, or None if unproven."""
    if (
        len(candidates) < 2
        or candidates[-1] == residual
        or sum(candidates[:2]) > residual
    ):
        return candidates[-1:]
    if len(candidates) > 2 and sum(candidates[:3]) <= residual:
        return None
    # At most two items fit. Pair each item with the longest preceding item that still fits.
    items = np.array(candidates)
    longest = candidates[-1]
    pair_idx = (
        np.minimum(
            np.searchsorted(items, residual - items, side="right"),
            np.arange(len(items)),
        )
        - 1
    )
    longer = items[pair_idx >= 0]
    shorter = items[pair_idx[pair_idx >= 0]]
    second = [candidates[pair_idx[-1]]] if pair_idx[-1] >= 0 else []
    is_dominated = (longer + shorter <= longest) | (shorter <= sum(second))
    return [longest, *second] if is_dominated.all() else None


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin that fits it, opening a new bin if none does."""
    patterns: list[BinPattern] = []
    for length, count in sorted(counts.items(), reverse=True):
        while count:
            index = bisect_left(patterns, (length,))
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else BinPattern(capacity, (), count)
            )
            # A bin remains the best fit until the next item no longer fits, so bins are filled sequentially.
            per_bin = min(best_fit.room // length, count)
            bins = min(count // per_bin, best_fit.bins)
            insort(
                patterns,
                BinPattern(
                    best_fit.room - per_bin * length,
                    (*best_fit.contents, (length, per_bin)),
                    bins,
                ),
            )
            if best_fit.contents and bins < best_fit.bins:
                insort(patterns, best_fit._replace(bins=best_fit.bins - bins))
            count -= per_bin * bins
    return patterns
