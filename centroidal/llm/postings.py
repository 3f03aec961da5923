"""Union and difference of posting lists (sorted lists of distinct integers).

Both use galloping (exponential) search to find the end of a run, then copy or skip the whole run. The search cost
depends on how often the lists interleave rather than on their length (Demaine et al., 2000).
"""

from bisect import bisect_left
from collections.abc import Sequence
from heapq import heappop, heappush


def galloping_search(ids: list[int], target: int, start: int) -> int:
    """Return the first index at or after `start` whose id is at least `target`, or `len(ids)` if there is none."""
    step, size = 1, len(ids)
    while start + step <= size and ids[start + step - 1] < target:
        start, step = start + step, 2 * step
    return bisect_left(ids, target, start, min(start + step - 1, size))


def union(posting_lists: Sequence[list[int]]) -> list[int]:
    """Union lists with a k-way merge, bulk-copying ids below the next head from the list with the smallest head."""
    merged = []
    heap = sorted(
        (ids[0], list_index, 0) for list_index, ids in enumerate(posting_lists) if ids
    )
    while heap:
        _, list_index, start = heappop(heap)
        ids = posting_lists[list_index]
        stop = galloping_search(ids, heap[0][0], start) if heap else len(ids)
        merged += ids[start:stop]
        # To avoid duplicates, skip an id that is also the head of another list; that list will emit it.
        start = max(stop, start + 1)
        if start < len(ids):
            heappush(heap, (ids[start], list_index, start))
    return merged


def difference(ids: list[int], excluded: list[int]) -> list[int]:
    """Return the ids not in `excluded`, alternately advancing each list to the other's head by galloping search."""
    remaining, start, excluded_index = [], 0, 0
    while start < len(ids):
        excluded_index = galloping_search(excluded, ids[start], excluded_index)
        stop = (
            galloping_search(ids, excluded[excluded_index], start)
            if excluded_index < len(excluded)
            else len(ids)
        )
        remaining += ids[start:stop]
        start = max(stop, start + 1)
    return remaining
