"""Normalize common identifier obfuscations while tracking character offsets in the source text."""

import html
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Cyrillic, Greek and punctuation homoglyphs, mapped to their ASCII equivalents.
LOOKALIKES = {
    "авекмнорстухіјѕԁһӏ": "abekmhopctyxijsdhl",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορτυχ": "aikvoptux",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "‐‑‒–—−。": "------.",
}
# Latin letters used in place of digits within a number.
DIGIT_LOOKALIKES = str.maketrans("OoIl", "0011")
# Words for the digits 0 to 9, by language.
DIGIT_WORDS = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
}
REPEAT_WORDS = {"double": 2, "triple": 3}

_WORD_TO_DIGIT = {"oh": "0"} | {
    word: str(digit)
    for words in DIGIT_WORDS.values()
    for digit, word in enumerate(words)
}
_DIGIT_WORD_PATTERNS = {
    lang: rf"(?ai:{'|'.join(words)})\b" for lang, words in DIGIT_WORDS.items()
}
_REPEAT = rf"(?:(?ai:{'|'.join(REPEAT_WORDS)})[ -])?"
_NUMBER_WORD_PREFIX = "".join(
    f"[{''.join(word[i] for word in (*_WORD_TO_DIGIT, *REPEAT_WORDS))}]" for i in (0, 1)
)
# Languages other than English require three consecutive digit words, since "un", "null" and others are ambiguous.
_SPELLED_NUMBER = r"\b(?=(?ai:{}))(?:{})".format(
    _NUMBER_WORD_PREFIX,
    "|".join(
        (
            rf"{_REPEAT}{word}(?:[ -]{_REPEAT}(?:{word}|(?ai:oh)\b))*"
            if lang == "en"
            else rf"{word}(?:[ -]{word}){{2,}}"
        )
        for lang, word in _DIGIT_WORD_PATTERNS.items()
    ),
)
_HTML_ENTITY = r"&(?:#[0-9]{2,7}|#[xX][0-9a-fA-F]{2,6}|commat|period|plus);"
# Percent-encoded "@", "+", "-" and ".".
_URL_ESCAPE = r"%(?:40|2[BbDdEe])"
_BRACKETS = (b"[", b"(", b"{", b"<")
_BRACKETED = r"[ \t]{{0,4}}+[\[({{<] {{0,2}}(?i:{}) {{0,2}}[\])}}>][ \t]{{0,4}}"
_JOINED_DOT = r"(?i:_dot_|-dot-)"
_DOT = rf"{_BRACKETED.format('dot|[.]')}|\b (?i:dot) \b"
_TLD = r"(?i:biz|com|edu|gov|info|net|org|[a-z][a-z])\b"
# A bare "at" is common in prose, so only match it before a domain with an obfuscated dot and a common TLD.
_BARE_AT = (
    r"\b (?i:at) (?!(?i:a|an|any|each|every|that|the|this) )"
    rf"(?=[\w.-]+(?:{_DOT}))(?=(?:[\w-]+(?:{_DOT}|\.)){{1,8}}{_TLD})"
)
_AT = rf"{_BRACKETED.format('at|@')}|\b (?:@|AT) \b|{_BARE_AT}"
# Require a full hostname to avoid false positives such as "created_at_utc", "stay-at-home" and file names.
_JOINED_AT = rf"(?i:_at_|-at-)(?=[\w.-]{{1,63}}?(?:{_JOINED_DOT}{_TLD}|\.(?i:biz|com|edu|gov|net|org)\b))"


class SpanMapping(NamedTuple):
    """Maps a span of the rewritten text to the corresponding span of the source."""

    start: int
    end: int
    source_start: int
    source_end: int


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of a pattern. Same-length replacements map to the source character by character.

    `clues` is an optional case-insensitive prefilter: texts containing none of them cannot match and are skipped.
    """

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]
    clues: tuple[bytes, ...] = ()

    def apply(self, text: str) -> tuple[str, list[SpanMapping]]:
        """Return the rewritten text and the edits that shifted its offsets."""
        edits = []
        if self.clues and not any(
            map(text.encode(errors="replace").lower().__contains__, self.clues)
        ):
            return text, edits

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(
                    SpanMapping(start, start + len(replacement), *match.span())
                )
            return replacement

        return self.pattern.sub(replace, text), edits


@cache
def _homoglyphs() -> dict[int, str]:
    """Build a translation table for homoglyphs, Unicode digits and anything whose NFKC form is one ASCII character."""
    table = {}
    for character in map(chr, range(0x80, sys.maxunicode + 1)):
        normalized = str(unicodedata.decimal(character, "")) or unicodedata.normalize(
            "NFKC", character
        )
        if len(normalized) == 1 and normalized.isascii():
            table[ord(character)] = normalized
    return table | {
        ord(glyph): normalized
        for pair in LOOKALIKES.items()
        for glyph, normalized in zip(*pair, strict=True)
    }


def _normalize_digit_lookalikes(match: re.Match) -> str:
    """Replace lookalike letters with digits if the match contains at least one real digit."""
    return match[0] if match[0].isalpha() else match[0].translate(DIGIT_LOOKALIKES)


def _parse_spelled_number(match: re.Match) -> str:
    words = re.split("[ -]", match[0].lower())
    return "".join(
        _WORD_TO_DIGIT.get(word, "") * REPEAT_WORDS.get(prev, 1)
        for prev, word in zip(["", *words], words)
    )


# Applied in order: escapes, invisible characters, homoglyphs, spelled-out digits, then "+", "@" and ".".
TRANSDUCERS = (
    Transducer(re.compile(_HTML_ENTITY), lambda match: html.unescape(match[0])),
    Transducer(re.compile(_URL_ESCAPE), lambda match: unquote(match[0])),
    Transducer(re.compile(r"[\xad\u200b-\u200f\u2060\ufeff]"), lambda match: ""),
    Transducer(
        re.compile(r"[\xa0\u0370-\U0010ffff]+"),
        lambda match: match[0].translate(_homoglyphs()),
    ),
    Transducer(
        re.compile(r"[0-9OoIl](?<!\w.)[0-9OoIl]+\b"), _normalize_digit_lookalikes
    ),
    Transducer(re.compile(_SPELLED_NUMBER), _parse_spelled_number),
    Transducer(re.compile(r"\b(?ai:plus) ?(?=[0-9])"), lambda match: "+", (b"plus",)),
    Transducer(re.compile(_AT), lambda match: "@", (*_BRACKETS, b" @ ", b" at ")),
    Transducer(re.compile(_JOINED_AT), lambda match: "@", (b"_at_", b"-at-")),
    Transducer(
        re.compile(f"{_DOT}|{_JOINED_DOT}"),
        lambda match: ".",
        (*_BRACKETS, b" dot ", b"_dot_", b"-dot-"),
    ),
)


class NormalizedText:
    """The `text` produced by applying all transducers, with offset mappings back to the source."""

    def __init__(self, source: str):
        self.text, self._layers = source, []
        for transducer in TRANSDUCERS:
            self.text, edits = transducer.apply(self.text)
            self._layers.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of `text` back to its half-open span in the source."""
        for edits in reversed(self._layers):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end


def _origin(edits: list[SpanMapping], position: int) -> tuple[int, int]:
    """Return the source span of the character at `position`."""
    index = bisect_right(edits, position, key=lambda edit: edit.start)
    edit = edits[index - 1] if index else SpanMapping(0, 0, 0, 0)
    if position < edit.end:
        return edit.source_start, edit.source_end
    source_offset = edit.source_end + position - edit.end
    return source_offset, source_offset + 1
