"""Match a weighted lexicon against text that may be obfuscated with homoglyphs or leetspeak."""

from __future__ import annotations

import bisect
import itertools
import json
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from pathlib import Path

import ahocorasick

# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВΒ",
    "c": "Сс",
    "d": "ԁ",
    "e": "ЕеΕε",
    "h": "НһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "ӏ",
    "m": "МмΜ",
    "n": "Ν",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "x": "ХхΧχ",
    "y": "УуΥ",
    "z": "Ζ",
}
# The soft hyphen and zero-width spaces and joiners.
_INVISIBLE_CHARS = "­​‌‍⁠﻿"
# Leetspeak substitutions. "1" can mean "i" or "l", so it is matched as either.
_LEET_TABLE = str.maketrans("0345789@$!|", "oeastbgas11")

_TO_LATIN = {
    ord(glyph): letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_TO_LATIN = {
    ord(chr(code).lower()): letter for code, letter in _TO_LATIN.items()
} | _TO_LATIN
_TO_LATIN |= dict.fromkeys(map(ord, _INVISIBLE_CHARS))
_OBFUSCATED_CHAR_PATTERN = re.compile(f"[{''.join(map(chr, _TO_LATIN))}]")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!|]+")
_PUNCTUATION_PATTERN = re.compile(r"[^a-z \w]+")
_MAX_AMBIGUOUS = 6
# Smoothing term added to the word count to limit the impact of one hit in a very short text.
_LENGTH_PRIOR = 20


@dataclass(frozen=True)
class Lexicon:
    """Weighted words or phrases, plus exception phrases within which matches are ignored.

    A trailing ``*`` makes an entry's last word a prefix match. A text's log odds of being toxic
    are ``bias`` plus the sum of each term's weight times its hits per hundred words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -4.0

    def save(self, path: str) -> None:
        """Write the lexicon to a local JSON file that can be reviewed and edited by hand."""
        Path(path).write_text(
            json.dumps(asdict(self), ensure_ascii=False, indent=1), "utf-8"
        )

    @classmethod
    def load(cls, path: str) -> Lexicon:
        """Load a lexicon written by :meth:`save`."""
        data = json.loads(Path(path).read_text("utf-8"))
        return cls(data["weights"], tuple(data["exceptions"]), data["bias"])


def fold(text: str) -> list[str]:
    """Split a text into lowercase words, normalising homoglyphs and leetspeak.

    Accents are preserved because they distinguish words. Standalone numbers and symbols at the
    end of a word are not decoded as letters.
    """
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
        text = (
            text.translate(_TO_LATIN) if _OBFUSCATED_CHAR_PATTERN.search(text) else text
        )
    text = _LEET_RUN_PATTERN.sub(_decode_leet, text.lower().replace("_", " "))
    return _PUNCTUATION_PATTERN.sub(" ", text).split()


def _decode_leet(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    if text[end : end + 1].isalpha():
        return (
            run[0].translate(_LEET_TABLE)
            if run[0].strip("!|") or len(run[0]) == 1
            else " "
        )
    if text[start - 1 : start].isalpha():
        return run[0].rstrip("@$!|").translate(_LEET_TABLE) + " "
    return run[0]


class Matcher:
    """Matches all terms and exceptions with a single Aho-Corasick automaton."""

    def __init__(self, terms: Sequence[str], exceptions: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        entries = [*enumerate(terms), *((None, phrase) for phrase in exceptions)]
        for term_index, entry in entries:
            for pattern in _expand_patterns(entry):
                self._automaton.add_word(pattern, (term_index, len(pattern)))
        self._automaton.make_automaton()

    def match(self, text: str) -> tuple[Counter[int], float]:
        """Return hit counts by term index and the factor scaling them to hits per hundred words."""
        words = fold(text)
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} "))
            if len(self._automaton)
            else []
        )
        exception_spans = sorted(
            (end - length, end)
            for end, (term_index, length) in matches
            if term_index is None
        )
        starts = [start for start, _ in exception_spans]
        max_ends = list(
            itertools.accumulate((end for _, end in exception_spans), max, initial=-1)
        )
        hits = Counter(
            term_index
            for end, (term_index, length) in matches
            if term_index is not None
            and max_ends[bisect.bisect_right(starts, end - length)] < end
        )
        return hits, 100 / (len(words) + _LENGTH_PRIOR)


def _expand_patterns(entry: str) -> Iterator[str]:
    """Yield an entry's match patterns, padded with spaces as word boundaries.

    Each of the first ``_MAX_AMBIGUOUS`` occurrences of "i" or "l" may also be spelled "1".
    """
    if words := fold(entry):
        pattern = f" {' '.join(words)}{'' if entry.endswith('*') else ' '}"
        parts = re.split("([il])", pattern, maxsplit=_MAX_AMBIGUOUS)
        choices = (
            (part, "1") if index % 2 else (part,) for index, part in enumerate(parts)
        )
        yield from map("".join, itertools.product(*choices))
