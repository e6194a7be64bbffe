"""A word-level generalised suffix automaton over multiple passages (Blumer et al., 1985).

It accepts every contiguous word sequence in a passage, using at most two states per word. Each
state also records the first document containing its sequences, so one automaton can check any
document for sequences that occur in an earlier one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

# Parallel lists indexed by state: transitions, suffix link, maximum length and first document id.
Automaton = tuple[list[dict[bytes, int]], list[int], list[int], list[int]]


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> Automaton:
    """Build an automaton from ``(doc_id, words)`` pairs, which must be in ascending id order."""
    edges, link, length, first_doc = automaton = [{}], [-1], [0], [0]

    def add_state(
        transitions: dict[bytes, int], suffix_link: int, max_length: int, doc_id: int
    ) -> int:
        edges.append(transitions)
        link.append(suffix_link)
        length.append(max_length)
        first_doc.append(doc_id)
        return len(edges) - 1

    def get_or_clone_target(state: int, word: bytes) -> int:
        """Return the transition's target state, cloning it if it also represents longer sequences."""
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = add_state(
            edges[target].copy(), link[target], length[state] + 1, first_doc[target]
        )
        link[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone

    for doc_id, words in passages:
        last = 0
        for word in words:
            if word in edges[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, length[last] + 1, doc_id)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = get_or_clone_target(state, word)
    return automaton


def matching_statistics(
    automaton: Automaton, words: Iterable[bytes], doc_id: int
) -> Iterator[int]:
    """Yield the longest match length ending at each word, against documents before ``doc_id``."""
    edges, link, length, first_doc = automaton
    state = match_length = 0
    for word in words:
        while True:
            target = edges[state].get(word)
            if target is not None and first_doc[target] < doc_id:
                state, match_length = target, match_length + 1
                break
            if not state:
                break
            state = link[state]
            match_length = length[state]
        yield match_length


def maximal_spans(match_lengths: Iterable[int], min_words: int) -> list[list[int]]:
    """Merge matches of at least ``min_words`` words into maximal ``[start, end)`` spans."""
    spans: list[list[int]] = []
    for end, match_length in enumerate(match_lengths, 1):
        if match_length >= min_words:
            if spans and end - match_length <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([end - match_length, end])
    return spans
