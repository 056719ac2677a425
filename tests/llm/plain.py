"""Brute-force reference implementations of the corpus operators in pure Python."""

import hashlib
import re
from collections import Counter, defaultdict
from string import ascii_lowercase, ascii_uppercase

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def digest(items, separator=","):
    return hashlib.sha256(separator.join(map(str, items)).encode()).hexdigest()


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_for_index(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def word_ngrams(words, n):
    """Return all word n-grams. Non-empty input with fewer than `n` words gives one short n-gram."""
    return [
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    ]


def compute_contamination(texts, items, window=10):
    """Map each document ID to its word count, matched word count and matched benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokenize_for_index(text), window):
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = {len(ngram) for ngram in item_ids_by_ngram}

    def measure_overlap(words):
        hit_positions, matched_ids = set(), set()
        for n in ngram_sizes:
            for i in range(len(words) - n + 1):
                if ids := item_ids_by_ngram.get(tuple(words[i : i + n])):
                    hit_positions.update(range(i, i + n))
                    matched_ids |= ids
        return len(words), len(hit_positions), sorted(matched_ids - {None})

    return {
        doc_id: measure_overlap(tokenize_for_index(text))
        for doc_id, text in texts.items()
    }


def repetition_counts(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 8-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = word_ngrams(words, 8) if len(words) >= 8 else []
    counts = Counter(ngrams)
    repeated = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def _passes_luhn(digits):
    return (
        sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
        % 10
        == 0
    )


_BASE_PII_RULES = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda value, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value, digits: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value, digits: 14 <= len(digits) <= 19 and _passes_luhn(digits),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value, digits: 10 <= len(digits) <= 15,
    ),
}


def base_spans(text):
    """Return `(kind, start, end)` for each valid match of the four base PII patterns."""
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {node: find(node) for node in nodes}


def near_duplicate_groups(texts, threshold_pct):
    """Map each document ID to its shingle count and component, using exact Jaccard similarity."""
    shingle_sets = {
        i: set(word_ngrams(split_on_whitespace((t or "").translate(_LOWER)), 5))
        for i, t in texts.items()
    }
    postings, edges = defaultdict(list), []
    for doc_id, shingles in shingle_sets.items():
        overlaps = Counter(other for shingle in shingles for other in postings[shingle])
        for other, shared in overlaps.items():
            if 100 * shared >= threshold_pct * (
                len(shingles) + len(shingle_sets[other]) - shared
            ):
                edges.append((doc_id, other))
        for shingle in shingles:
            postings[shingle].append(doc_id)
    return {
        i: (len(shingle_sets[i]), root)
        for i, root in components(shingle_sets, edges).items()
    }
