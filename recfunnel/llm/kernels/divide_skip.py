"""T-occurrence search within one tile of documents, using DivideSkip (Li, Lu and Lu, ICDE 2008).

Shingles that occur in exactly the same documents share one inverted list, weighted by the number of those shingles.
"""

import heapq
import math
from bisect import bisect_left
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Cost of a probe relative to a merge step, as measured in the paper.
PROBE_COST = 0.0085

WeightedList = tuple[list[int], int]


class DocumentProfile(NamedTuple):
    """A document's shingle count, known connected component, and the inverted lists it shares with other documents."""

    size: int
    doc_id: int
    component_id: int
    list_ids: list[int]
    weights: list[int]


class SimilarPair(NamedTuple):
    """A pair of documents with the intersection and union sizes of their shingle sets."""

    doc_id: int
    other_id: int
    n_shared: int
    n_union: int


def merge_skip(
    lists: list[WeightedList], needed: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Yield (ID, weight) for each ID in ``id_range`` whose total weight in the sorted lists is at least ``needed``."""
    heap = []
    target = id_range.start
    popped = range(len(lists))
    while True:
        for list_idx in popped:
            postings = lists[list_idx][0]
            if (position := bisect_left(postings, target)) < len(postings):
                heapq.heappush(heap, (postings[position], list_idx))
        if not heap or (min_id := heap[0][0]) >= id_range.stop:
            return
        popped, weight = [], 0
        while heap and (heap[0][0] == min_id or weight + lists[heap[0][1]][1] < needed):
            popped.append(heapq.heappop(heap)[1])
            weight += lists[popped[-1]][1]
        if weight >= needed:
            yield min_id, weight
            target = min_id + 1
        else:
            # The popped lists cannot reach the threshold on their own, so skip to the next ID in another list.
            target = heap[0][0] if heap else id_range.stop


def divide_skip(
    lists: list[WeightedList], needed: int, id_range: range
) -> Iterator[tuple[int, int]]:
    """Yield the same results as ``merge_skip`` by merging the short lists and probing the long ones per candidate."""
    short_lists = sorted(lists, key=lambda entry: len(entry[0]))
    long_lists = []
    long_weight = 0
    max_length = len(short_lists[-1][0]) if short_lists else 0
    max_long_weight = min(
        needed / (PROBE_COST * math.log2(max_length + 1) + 1), needed - 1
    )
    while short_lists and long_weight + short_lists[-1][1] <= max_long_weight:
        long_lists.append(short_lists.pop())
        long_weight += long_lists[-1][1]
    for candidate, weight in merge_skip(short_lists, needed - long_weight, id_range):
        upper_bound = weight + long_weight
        for postings, list_weight in reversed(long_lists):
            position = bisect_left(postings, candidate)
            if position == len(postings) or postings[position] != candidate:
                upper_bound -= list_weight
                if upper_bound < needed:
                    break
        else:
            yield candidate, upper_bound


class TileIndex:
    """An inverted index over the documents of a tile. Documents are indexed in order of size and can be removed."""

    def __init__(self, profiles: Iterable[DocumentProfile], percent: int):
        self.profiles = sorted(profiles)
        self.percent = percent
        self.left = list(range(len(self.profiles)))
        self.lists = defaultdict(list)
        for doc_idx, profile in enumerate(self.profiles):
            for list_id in profile.list_ids:
                self.lists[list_id].append(doc_idx)

    def take_out(self, doc_idx: int) -> None:
        """Remove a document from the index so that later searches exclude it."""
        for postings in (
            self.left,
            *map(self.lists.get, self.profiles[doc_idx].list_ids),
        ):
            del postings[bisect_left(postings, doc_idx)]

    def search(self, doc_idx: int) -> dict[int, SimilarPair]:
        """Return the similar pairs between a document and those still indexed, keyed by the match's index."""
        query = self.profiles[doc_idx]
        percent = self.percent
        start = bisect_left(
            self.left,
            percent * query.size,
            key=lambda other: 100 * self.profiles[other].size,
        )
        if start == len(self.left):
            return {}
        lists = [
            entry
            for entry in zip(map(self.lists.get, query.list_ids), query.weights)
            if entry[0]
        ]

        def min_overlap(other: DocumentProfile) -> int:
            return -(-percent * (query.size + other.size) // (100 + percent))

        stop = bisect_left(
            self.profiles, sum(weight for _, weight in lists) + 1, key=min_overlap
        )
        id_range = range(self.left[start], stop)
        pairs = {}
        for match_idx, overlap in (
            divide_skip(lists, min_overlap(self.profiles[id_range.start]), id_range)
            if id_range
            else ()
        ):
            if overlap >= min_overlap(other := self.profiles[match_idx]):
                pairs[match_idx] = SimilarPair(
                    *sorted((query.doc_id, other.doc_id)),
                    overlap,
                    query.size + other.size - overlap,
                )
        return pairs


def every_link(
    profiles: Iterable[DocumentProfile], percent: int
) -> Iterator[SimilarPair]:
    """Yield all document pairs in a tile with a Jaccard similarity of at least ``percent`` percent."""
    index = TileIndex(profiles, percent)
    for doc_idx in range(len(index.profiles)):
        index.take_out(doc_idx)
        yield from index.search(doc_idx).values()


def spanning_links(
    profiles: Iterable[DocumentProfile], percent: int
) -> Iterator[SimilarPair]:
    """Yield a spanning forest of the ``every_link`` graph. Each known component is removed from the index as a unit."""
    index = TileIndex(profiles, percent)
    unvisited = defaultdict(list)
    for doc_idx, profile in enumerate(index.profiles):
        unvisited[profile.component_id].append(doc_idx)

    def visit_component(profile: DocumentProfile) -> list[int]:
        members = unvisited.pop(profile.component_id, [])
        for member in members:
            index.take_out(member)
        return members

    # Documents with few unique shingles have the most matches, so visiting them first shrinks the index fastest.
    for seed in sorted(
        index.profiles, key=lambda profile: profile.size - sum(profile.weights)
    ):
        frontier = deque(visit_component(seed))
        while frontier:
            for match_idx, pair in index.search(frontier.popleft()).items():
                if members := visit_component(index.profiles[match_idx]):
                    frontier.extend(members)
                    yield pair
