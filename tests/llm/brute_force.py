"""Naive reference implementations of the corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def word_ngrams(words: list[str], ngram_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[i : i + ngram_size]) for i in range(len(words) - ngram_size + 1)
    ]


def compute_quality_metrics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = word_ngrams(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def compute_contamination(
    texts: dict, items: list[tuple], ngram_size: int = 10
) -> dict:
    """Return each document's word count, contaminated spans and matching benchmark item IDs."""

    def tokenize(text: str | None) -> list[re.Match]:
        lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return list(re.finditer(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = [match[0] for match in tokenize(text)]
        for ngram in word_ngrams(words, min(ngram_size, len(words))) if words else ():
            item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    results = {}
    for doc_id, text in texts.items():
        tokens, hit_positions, matched_item_ids = tokenize(text), set(), set()
        for size in ngram_sizes:
            for i, ngram in enumerate(
                word_ngrams([match[0] for match in tokens], size)
            ):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(i, i + size))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        spans = zip(
            (
                tokens[i].start()
                for i in sorted(hit_positions)
                if i - 1 not in hit_positions
            ),
            (
                tokens[i].end()
                for i in sorted(hit_positions)
                if i + 1 not in hit_positions
            ),
        )
        results[doc_id] = {
            "n_words": len(tokens),
            "n_hit": len(hit_positions),
            "contaminated": bool(hit_positions),
            "item_ids": sorted(map(str, matched_item_ids - {None})),
            "spans": [{"start": start, "end": end} for start, end in spans],
        }
    return results


def find_similar_pairs(
    texts: dict, threshold: float = 0.8, shingle_size: int = 5
) -> dict[tuple, float]:
    shingle_sets = {
        doc_id: set(word_ngrams(words, min(shingle_size, len(words))))
        for doc_id, text in sorted(texts.items())
        if (words := split_words(text))
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    jaccard = {
        (a, b): n / (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in jaccard.items()
        if similarity >= threshold
    }


def lowest_connected(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if roots[a] != roots[b]:
                roots[a] = roots[b] = min(roots[a], roots[b])
                changed = True
    return roots


def cluster_near_duplicates(
    texts: dict, threshold: float = 0.8
) -> dict[int, tuple[int, int]]:
    pairs = find_similar_pairs(texts, threshold)
    degrees = Counter(itertools.chain(*pairs))
    return {
        doc_id: (root, degrees[doc_id])
        for doc_id, root in lowest_connected(texts, pairs).items()
    }


def find_secrets_by_pattern(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    secrets = [
        ("assign", *m.span())
        for m in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    secrets += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    secrets += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def remove_duplicate_spans(texts: dict, ngram_size: int = 13) -> dict[int, list[str]]:
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = split_words(text)
        ngrams = word_ngrams(words, ngram_size)
        duplicate_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for k in range(ngram_size)
        }
        deduplicated[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_positions
        ]
        seen.update(ngrams)
    return deduplicated
