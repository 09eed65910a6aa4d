"""Brute-force reference implementations that give exact results and are not meant to scale."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def rule_counts(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated trigrams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    covered = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def shingles(text: str | None, size: int = 5) -> set[tuple[str, ...]]:
    words = WORD_PATTERN.findall(ascii_lower(text))
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size, 0) + 1)
        }
        if words
        else set()
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def jaccard_groups(
    texts: Mapping[int, str | None], threshold: str = "0.75", size: int = 5
) -> list[tuple]:
    """Return each document's id, shingle count, component id and degree, using all-pairs Jaccard similarity."""
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    min_similarity = Fraction(threshold)
    edges = []
    for src, dst in combinations(shingle_sets, 2):
        overlap = len(shingle_sets[src] & shingle_sets[dst])
        if overlap and overlap >= min_similarity * (
            len(shingle_sets[src]) + len(shingle_sets[dst]) - overlap
        ):
            edges.append((src, dst))
    degrees = Counter(node for edge in edges for node in edge)
    component_ids = components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id], degrees[doc_id])
        for doc_id in shingle_sets
    ]


def benchmark_windows(
    items: Iterable[tuple[object, str | None]], ngram_size: int = 10
) -> dict[tuple, set]:
    ngram_index = {}
    for item_id, text in items:
        words = BENCHMARK_WORD_PATTERN.findall(ascii_lower(text))
        for start in range(max(len(words) - ngram_size, 0) + 1 if words else 0):
            ngram_index.setdefault(tuple(words[start : start + ngram_size]), set()).add(
                item_id
            )
    return ngram_index


def contamination(
    text: str | None, ngram_index: Mapping[tuple, set]
) -> tuple[int, set[int], list[str]]:
    """Return the word count, the contaminated word positions and the sorted ids of matching benchmark items."""
    words = BENCHMARK_WORD_PATTERN.findall(ascii_lower(text))
    positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                positions.update(range(start, start + length))
                item_ids |= matched_ids
    return len(words), positions, sorted(map(str, item_ids - {None}))


def find_base_secrets(text: str | None, whole: bool = False) -> list[str]:
    """Return the spans matched by the base secret rules as kind:start:end, sorted by start and then rule order.

    Each span covers the secret value, or the full match if ``whole`` is true.
    """
    assign_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    spans = sorted(
        (match.start(0 if whole else group), rank, kind, match.end())
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
