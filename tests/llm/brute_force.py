"""Brute-force reference implementations of the corpus operators. `texts` maps ids to texts in ascending id order."""

import re
import string
import zlib
from fractions import Fraction
from itertools import combinations

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return text.translate(_LOWER)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def get_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def is_similar(left, right, threshold):
    overlap = len(left & right)
    return (
        overlap > 0
        and overlap * threshold.denominator
        >= (len(left) + len(right) - overlap) * threshold.numerator
    )


def build_shingles(text, length):
    tokens = words(ascii_lower(text))
    return {
        tuple(tokens[start : start + length])
        for start in range(max(len(tokens) - length + 1, 1))
        if tokens
    }


def find_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def find_near_duplicate_groups(texts, length, threshold=Fraction(4, 5)):
    shingles = {doc_id: build_shingles(text, length) for doc_id, text in texts.items()}
    return find_components(
        shingles,
        [
            (a, b)
            for a, b in combinations(shingles, 2)
            if is_similar(shingles[a], shingles[b], threshold)
        ],
    )


def remove_repeated_lines(texts, threshold=Fraction(4, 5)):
    """Return each document's lines after removing near-duplicates of earlier lines in the corpus."""
    seen, remaining = {}, {}
    for doc_id, text in texts.items():
        remaining[doc_id] = []
        for line in text.split("\n"):
            tokens = frozenset(words(line))
            sizes = range(
                int(len(tokens) * threshold), int(len(tokens) / threshold) + 1
            )
            if not any(
                is_similar(tokens, candidate, threshold)
                for size in sizes
                for candidate in seen.get(size, ())
            ):
                remaining[doc_id].append(line)
            seen.setdefault(len(tokens), set()).add(tokens)
    return remaining


def compute_benchmark_overlap(texts, items, length=13):
    """Return each document's word count, matched word count, and set of matched benchmark item ids."""

    def tokenize(text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        )

    ngram_index, overlap = {}, {}
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - length + 1, bool(tokens))):
            ngram_index.setdefault(tokens[start : start + length], set()).add(item_id)
    sizes = {len(ngram) for ngram in ngram_index}
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(tokens) - size + 1):
                if item_ids := ngram_index.get(tokens[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        overlap[doc_id] = len(tokens), len(hit_positions), matched_ids - {None}
    return overlap


def find_repeated_bytes(texts, length):
    """Return each document's maximal duplicate byte spans and the bytes left after removing them."""
    seen, result = set(), {}
    for doc_id, text in texts.items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        result[doc_id] = spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
    return result
