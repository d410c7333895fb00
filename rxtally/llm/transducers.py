"""Normalise obfuscated text, tracking the source offsets of each output character."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import cache
from itertools import chain
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and full stops, mapped to the ASCII characters they resemble.
_HOMOGLYPH_MAP = {
    "АВЕКМНОРСТУХЅІЈ": "ABEKMHOPCTYXSIJ",
    "аеорсухѕіјһԁӏ": "aeopcyxsijhdl",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "αικνορυ": "aikvopu",
    "İı": "Ii",
    "‐‑‒–—−": "------",
    "·。｡": "...",
}
# The digits 0 to 9 in English, French, German and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DOT_WORDS = "dot|point|punkt|punto"
_AT_WORDS = "at|arobase|arroba"
_COMMON_TLDS = "com|org|net|edu|gov|info|biz|io|co|eu|uk|de|fr|ru|jp|cn"
# Words that typically precede "at <website>", and words that introduce an email address.
_WEBSITE_CUE_WORDS = "look|looks|looked|looking|available|found|hosted|published|online|more|here|work|works|me|us|him|her"
_EMAIL_CUE_WORDS = "mail|contact|write|reach|address"
_LAST_WORD = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]*+\Z")
_PLAIN_DOMAIN = re.compile(rf"(?:[A-Za-z0-9-]{{1,63}}+\.){{1,6}}(?i:{_COMMON_TLDS})\b")
_CONTEXT_CHARACTERS = 64


class Edit(NamedTuple):
    """Maps the output span `start` to `end` back to the input span `source_start` to `source_end`."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Replaces each match of `pattern` with `emit(match)`, leaving all other text unchanged."""

    pattern: re.Pattern
    emit: Callable[[re.Match], str]

    def apply(self, text: str) -> tuple[str, list[Edit]]:
        """Return the rewritten text and the edits that changed its length."""
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            output = self.emit(match)
            if len(output) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(replace, text), edits


def source_span(edits: list[Edit], start: int, end: int) -> tuple[int, int]:
    """Map a non-empty span of a transducer's output back to the corresponding input span."""

    def map_to_source(position: int) -> tuple[int, int]:
        num_preceding = bisect_right(edits, position, key=lambda edit: edit.start)
        edit = edits[num_preceding - 1] if num_preceding else Edit(0, 0, 0, 0)
        if position < edit.end:
            return edit.source_start, edit.source_end
        source_position = position - edit.end + edit.source_end
        return source_position, source_position + 1

    return map_to_source(start)[0], map_to_source(end - 1)[1]


@cache
def deobfuscation() -> tuple[Transducer, ...]:
    """Return the transducers for homoglyphs, spelled-out digits and obfuscated symbols, in application order."""
    return (
        *_build_homoglyph_transducers(),
        *_build_spelled_number_transducers(),
        *_build_obfuscated_symbol_transducers(),
    )


def _build_homoglyph_transducers() -> tuple[Transducer, ...]:
    replacements = {}
    for character in map(chr, chain(range(0x80, 0x20000), range(0xE0000, 0xE0080))):
        if character.isdecimal():
            replacements[character] = str(unicodedata.decimal(character))
        elif unicodedata.category(character) == "Cf":
            replacements[character] = ""
        elif (nfkc_form := unicodedata.normalize("NFKC", character)).isascii():
            replacements[character] = nfkc_form
    for homoglyphs, ascii_chars in _HOMOGLYPH_MAP.items():
        replacements.update(zip(homoglyphs, ascii_chars, strict=True))
    one_to_one = str.maketrans(
        {character: form for character, form in replacements.items() if len(form) == 1}
    )
    length_changing = "".join(
        character for character, form in replacements.items() if len(form) != 1
    )
    candidate_char = r"[^\x00-\x7f\xc0-\xff]"
    return (
        Transducer(
            re.compile(f"{candidate_char}{candidate_char}*"),
            lambda match: match[0].translate(one_to_one),
        ),
        Transducer(
            re.compile(f"{candidate_char}(?<=[{length_changing}])"),
            lambda match: replacements[match[0]],
        ),
    )


def _build_spelled_number_transducers() -> tuple[Transducer, ...]:
    digits = {
        name: str(digit)
        for names in _DIGIT_NAMES
        for digit, name in enumerate(names.split())
    }
    name_pattern = "|".join(
        f"{initial}(?i:{'|'.join(name[1:] for name in digits if name[0] == initial.lower())})"
        for initial in sorted(
            {to_case(name[0]) for name in digits for to_case in (str.lower, str.upper)}
        )
    )
    return (
        Transducer(
            re.compile(rf"\b(?:{name_pattern})\b"),
            lambda match: digits.get(match[0].lower(), match[0]),
        ),
        # Join space-separated single digits, such as those converted from words, into one number.
        Transducer(
            re.compile(r"[0-9](?<!\w[0-9])(?: [0-9]\b)++"),
            lambda match: match[0].replace(" ", ""),
        ),
        Transducer(
            re.compile(r"[pP](?<!\w.)(?i:lus) ?(?=[0-9])|\+ (?=[0-9])"),
            lambda match: "+",
        ),
    )


def _build_obfuscated_symbol_transducers() -> tuple[Transducer, ...]:
    def build_bracketed_pattern(alternatives: str) -> str:
        return rf"[\[({{<] ?(?i:{alternatives}) ?[\])}}>] *+"

    def build_symbol_pattern(symbol: str, words: str, lookahead: str) -> str:
        bracketed = build_bracketed_pattern(f"{words}|{re.escape(symbol)}")
        spaced = rf" (?<!  ) *+(?:{bracketed}|(?i:{words}|{re.escape(symbol)}) ++{lookahead})"
        return rf"{spaced}|{bracketed}|_(?i:{words})_|-(?i:{words})-{lookahead}"

    label = r"[A-Za-z0-9]{1,63}(?:-[A-Za-z0-9]{1,63}){0,4}?"
    dot = build_symbol_pattern(".", _DOT_WORDS, "")
    # Treat a bare "at" as ordinary prose unless it precedes a domain with a clearly obfuscated dot or a common TLD.
    unambiguous_dot = (
        rf" *+{build_bracketed_pattern(_DOT_WORDS + '|[.]')}|[_-](?i:dot)[_-]| DOT "
    )
    domain_suffix = (
        rf"(?:{unambiguous_dot})[A-Za-z]{{2}}|(?:\.|{dot})(?i:{_COMMON_TLDS})(?![\w@])"
    )
    at = build_symbol_pattern(
        "@",
        _AT_WORDS,
        rf"(?={label}(?:(?:\.|{dot}){label}){{0,5}}?(?:{domain_suffix}))",
    )
    return Transducer(re.compile(at), _normalize_at_sign), Transducer(
        re.compile(dot), lambda match: "."
    )


def _normalize_at_sign(match: re.Match) -> str:
    """Return "@", unless the match is a bare "at" that refers to a website, as in "look at example.org".

    If the domain's dots are not obfuscated either, an email cue is required: a preceding colon or cue word, or a local
    part that is not purely alphabetic.
    """
    if not match[0].strip().isalpha():
        return "@"
    left_context = match.string[
        max(match.start() - _CONTEXT_CHARACTERS, 0) : match.start()
    ]
    local_part = _LAST_WORD.search(left_context)
    has_cue = not local_part[0].isalpha() or re.search(
        rf"(?i:{_EMAIL_CUE_WORDS})|:\s*+\Z", left_context[: local_part.start()]
    )
    is_email = has_cue or not _PLAIN_DOMAIN.match(match.string, match.end())
    return (
        "@"
        if is_email and not re.fullmatch(_WEBSITE_CUE_WORDS, local_part[0].lower())
        else match[0]
    )
