"""Non-recursive suffix array construction by grouping (GSACA), vectorized across strings.

See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016).
The groups of one string must be processed sequentially, but strings are independent of each other.
Each step therefore processes the next group of every string in one set of array operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyhouse.llm.arrays import concat_ranges, offsets_to_row_indices, runs


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all strings, as positions in `data`."""
    # Terminate each string with a sentinel that sorts before any byte.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    bounds = offsets + np.arange(len(offsets))
    string_idx = offsets_to_row_indices(bounds)

    groups = _SuffixGroups(string_idx * 257 + symbols)
    steps = _group_by_lyndon_prefix(groups, bounds)
    order = np.empty(len(symbols), np.int64)
    order[_rank_within_groups(groups.of, steps)] = np.arange(len(symbols))
    return np.delete(order - string_idx, bounds[:-1])


class _SuffixGroups:
    """Suffixes grouped by known common prefix. A group's id is its first suffix array slot."""

    def __init__(self, first_symbols: np.ndarray) -> None:
        size = len(first_symbols)
        self.of, self.size, self.ending_at, self._list_at, self._list_length = np.empty(
            (5, size), np.int64
        )
        # Lazy deletion: a suffix that changes group is appended again, and its stale entry is
        # skipped on read.
        self._lists = np.empty(2 * size, np.int64)
        self._listed = 0
        keys = np.sort((first_symbols << 32) | np.arange(size))
        self._open(keys & 0xFFFFFFFF, np.arange(size), keys >> 32)

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes of the given groups, in text order within each group."""
        lengths = self._list_length[group_ids]
        entries = self._lists[concat_ranges(self._list_at[group_ids], lengths)]
        return entries[self.of[entries] == group_ids.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, priority: np.ndarray) -> None:
        """Move suffixes into new groups directly above their old ones, by ascending `priority`."""
        is_non_singleton = self.size[self.of[suffixes]] > 1
        suffixes = suffixes[is_non_singleton]
        if not len(suffixes):
            return
        keys = (self.of[suffixes] << 32) | priority[is_non_singleton]
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, num_moved = runs(keys >> 32)
        old_groups = keys[starts] >> 32
        num_remaining = self.size[old_groups] - num_moved
        self.size[old_groups] = num_remaining
        self.ending_at[old_groups + np.maximum(num_remaining - 1, 0)] = old_groups
        self._open(
            suffixes[order], concat_ranges(old_groups + num_remaining, num_moved), keys
        )

    def _open(self, suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray) -> None:
        starts, sizes = runs(keys)
        group_ids = slots[starts]
        self.of[suffixes] = group_ids.repeat(sizes)
        self.size[group_ids] = self._list_length[group_ids] = sizes
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._list_at[group_ids] = self._listed + starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


class _LyndonStep(NamedTuple):
    """The groups finalized in one step.

    Each member consists of its Lyndon prefix, `repeats` further copies of it, and the suffix
    starting at `rest`.
    """

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, bounds: np.ndarray
) -> list[_LyndonStep]:
    """Finalize groups in descending order until each corresponds to one longest Lyndon prefix.

    Finalized suffixes are removed from a linked list, so a member's left neighbor outside its
    group is its previous smaller suffix. That suffix's prefix is extended by the member's prefix,
    which promotes it above its current group.
    """
    prev_link = np.arange(-1, bounds[-1] - 1)
    next_link = np.arange(1, bounds[-1] + 1)
    current_groups = bounds[1:]
    lower_bounds = bounds[:-1] + 1
    steps = []
    while (is_active := current_groups > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        current_groups = groups.ending_at[current_groups[is_active] - 1]
        members = groups.members(current_groups)

        left_neighbors = prev_link[members]
        is_run_boundary = np.ones(len(members) + 1, bool)
        is_run_boundary[1:-1] = left_neighbors[1:] != members[:-1]
        (run_bounds,) = is_run_boundary.nonzero()
        last_idx = run_bounds[1:] - 1
        run_lengths = run_bounds[1:] - run_bounds[:-1]
        prev_smaller = left_neighbors[run_bounds[:-1]]
        rest = next_link[members[last_idx]]
        next_link[prev_smaller], prev_link[rest] = rest, prev_smaller
        groups.promote(prev_smaller, run_lengths)

        if len(members) > len(current_groups):
            repeats = last_idx.repeat(run_lengths) - np.arange(len(members))
            sizes = groups.size[current_groups]
            steps.append(
                _LyndonStep(
                    current_groups, sizes, members, repeats, rest.repeat(run_lengths)
                )
            )
    return steps


def _rank_within_groups(rank: np.ndarray, steps: list[_LyndonStep]) -> np.ndarray:
    """Rank the suffixes within each group, processing groups in ascending order.

    A member's `rest` belongs to a lower group, so its rank is already known.
    """
    for group_ids, sizes, members, repeats, rest in reversed(steps):
        keys = ((group_ids.repeat(sizes) + repeats) << 32) | rank[rest]
        rank[members[keys.argsort(kind="stable")]] = concat_ranges(group_ids, sizes)
    return rank
