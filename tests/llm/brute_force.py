"""Brute-force reference implementations of the corpus operators."""

import re
from collections import defaultdict
from itertools import combinations

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def shingles(text: str | None, width: int = 5) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def find_jaccard_pairs(
    shingle_sets: dict[int, frozenset], threshold_percent: int = 75
) -> set[tuple[int, int, int, int]]:
    """Return both IDs, the intersection size and the union size for each pair that meets the threshold."""
    pairs = set()
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        intersection_size = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = (
            len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - intersection_size
        )
        if (
            intersection_size
            and 100 * intersection_size >= threshold_percent * union_size
        ):
            pairs.add((left_id, right_id, intersection_size, union_size))
    return pairs


def components(ids, edges) -> dict[int, int]:
    groups = {node_id: {node_id} for node_id in ids}
    for src, dst, *_ in edges:
        if groups[src] is not groups[dst]:
            merged = groups[src] | groups[dst]
            groups.update(dict.fromkeys(merged, merged))
    return {node_id: min(group) for node_id, group in groups.items()}


def tokenize_for_index(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_contamination(
    docs: dict[int, str | None], items: list[tuple], window: int = 10
) -> dict[int, tuple]:
    """Return each document's word count, contaminated word count and sorted matching item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_for_index(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_ngram[tuple(words[start : start + window])].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    report = {}
    for doc_id, text in docs.items():
        words = tokenize_for_index(text)
        matched_positions = set()
        matched_items = set()
        for length in ngram_lengths:
            for start in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_items |= item_ids
        report[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(matched_items - {None}),
        )
    return report


def pattern_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, candidate: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in candidate.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
