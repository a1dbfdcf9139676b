"""Transducers that deobfuscate addresses and numbers while tracking each character's source offset."""

from __future__ import annotations

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.parse import unquote

# An edit replaces ``text[start:end]`` with a string. A transducer yields ordered, non-overlapping edits.
Edit = tuple[int, int, str]
Transducer = Callable[[str], Iterable[Edit]]

# Cyrillic, Greek and punctuation homoglyphs, paired with their ASCII equivalents.
LOOKALIKES = (
    ("асԁеһіјкморԛѕԝхуАВСЕНІЈКМОРЅТХУ", "acdehijkmopqswxyABCEHIJKMOPSTXY"),
    ("αεικορτυνχΑΒΕΗΙΚΜΝΟΡΤΧΥΖ", "aeikoptuvxABEHIKMNOPTXYZ"),
    ("‐‑‒–—−·。｡", "------..."),
)
# Letters that can stand in for digits within a number.
DIGIT_LOOKALIKES = {"O": "0", "o": "0", "I": "1", "l": "1"}
# The soft hyphen, plus zero-width spaces, joiners and direction marks.
INVISIBLE = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"

# The digits from 0 to 9 in English, German, French and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
DOT_NAMES = ("dot", "punkt", "point", "punto")
AT_NAMES = ("at", "arobase", "arroba")
NUMBER_WORDS = {
    **{
        name: str(digit)
        for names in DIGIT_NAMES
        for digit, name in enumerate(names.split())
    },
    **dict.fromkeys(DOT_NAMES, "."),
    "oh": "0",
    "plus": "+",
    "dash": "-",
}
REPEAT_COUNTS = {"double": 2, "triple": 3}
# Number of digits in the shortest identifier, an IP address.
MIN_DIGITS = 4


def _build_homoglyph_map() -> dict[str, str]:
    """Map look-alikes, digits of all scripts, and full-width, circled and mathematical forms to ASCII."""
    mapping = dict.fromkeys(INVISIBLE, "")
    for character in map(chr, range(0x80, 0x20000)):
        if character.isdecimal():
            mapping[character] = str(unicodedata.decimal(character))
        elif (
            len(normalized := unicodedata.normalize("NFKC", character)) == 1
            and normalized.isascii()
        ):
            mapping[character] = normalized
    for homoglyphs, normalized in LOOKALIKES:
        mapping.update(zip(homoglyphs, normalized, strict=True))
    return mapping


def _bracketed_pattern(names: Iterable[str]) -> str:
    return rf"[\[({{<] ?(?:{'|'.join(names)}) ?[\])}}>]"


HOMOGLYPHS = _build_homoglyph_map()
# Anything except ASCII and accented Latin-1 letters, which are common and never treated as obfuscation.
UNUSUAL_CHARACTER = re.compile(r"[^\x00-\x7f\xc0-\xff]")
# HTML character references, and the percent-encoded symbols that occur in addresses and numbers.
ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period|plus|nbsp);|%(?:40|2[BbEe])"
)
SPACED_OUT = re.compile(r"(?<!\S)\w(?: [\w.@+-](?!\w)){4,}+")
LETTERS_AS_DIGITS = re.compile(
    r"\b(?=[OoIl]*+[0-9])[0-9OoIl]++\b|(?<=[0-9]\.)[OoIl]++(?=\.[0-9])"
)

DIGIT_NAME = "|".join(name for name, symbol in NUMBER_WORDS.items() if symbol.isdigit())
BRACKETED_AT = _bracketed_pattern([*AT_NAMES, "@"])
BRACKETED_DOT = _bracketed_pattern([*DOT_NAMES, r"\."])
OBFUSCATED_DOT = (
    rf" {{0,3}}{BRACKETED_DOT} {{0,3}}| (?:{'|'.join(DOT_NAMES)}|\.) |_dot_"
)
OBFUSCATED_AT = rf" {{0,3}}{BRACKETED_AT} {{0,3}}| @ |_at_"
SPELLED_AT = rf" (?:{'|'.join(AT_NAMES)}) "

SPELLED_DIGIT = rf"(?:(?:{'|'.join(REPEAT_COUNTS)}) )?(?:{DIGIT_NAME})"
_NUMERAL = rf"(?:[0-9]++|{SPELLED_DIGIT}\b)"
NUMBER = re.compile(
    rf"(?:\bplus |\+ ?|\b){_NUMERAL}(?:(?:{OBFUSCATED_DOT}| dash |[ ().-]{{1,2}}){_NUMERAL})++",
    re.I,
)
NUMBER_PART = re.compile(
    rf"(?P<dot>{OBFUSCATED_DOT})|(?<=\+) |plus | dash |{SPELLED_DIGIT}\b", re.I
)
DOT = re.compile(OBFUSCATED_DOT, re.I)
AT_AND_DOMAIN = re.compile(
    rf"(?P<at>{OBFUSCATED_AT}|(?P<spoken>{SPELLED_AT})|@)"
    rf"(?P<domain>(?:[a-z0-9-]++(?:{OBFUSCATED_DOT}|\.))+(?P<top>[a-z]{{2,}}+))(?![^\W_]|[\w.%+-]{{0,64}}@)",
    re.I,
)
LOCAL_PART = re.compile(
    rf"(?<![a-z0-9%+-])[a-z0-9%+-]++(?:(?:{OBFUSCATED_DOT}|[._])[a-z0-9%+-]++)*+\Z",
    re.I,
)
# An email local part has at most 64 characters; this leaves room for spelled-out dots.
MAX_LOCAL_PART_CHARS = 256
# TLDs that mark "x at y dot z" as an email address rather than prose, in addition to all two-letter TLDs.
GENERIC_TLDS = frozenset("app biz com dev edu gov info int mil name net org".split())


def plain_escapes(text: str) -> Iterator[Edit]:
    """Decode the HTML and URL escapes that pages use to hide addresses from scrapers."""
    for match in ESCAPE.finditer(text):
        yield *match.span(), html.unescape(unquote(match[0]))


def plain_characters(text: str) -> Iterator[Edit]:
    """Replace homoglyphs with their ASCII equivalents and remove invisible characters."""
    for match in UNUSUAL_CHARACTER.finditer(text):
        if match[0] in HOMOGLYPHS:
            yield *match.span(), HOMOGLYPHS[match[0]]


def plain_spacing(text: str) -> Iterator[Edit]:
    """Remove the spaces from email addresses written with a space after every character."""
    for match in SPACED_OUT.finditer(text) if " @ " in text else ():
        if "@" in match[0] and match[0].rstrip(" .")[-1].isalpha():
            yield from (
                (offset, offset + 1, "")
                for offset in range(match.start() + 1, match.end(), 2)
            )


def plain_digits(text: str) -> Iterator[Edit]:
    """Replace look-alike letters with digits in otherwise numeric tokens or between the dots of a number."""
    for match in LETTERS_AS_DIGITS.finditer(text):
        for offset, character in enumerate(match[0], match.start()):
            if character in DIGIT_LOOKALIKES:
                yield offset, offset + 1, DIGIT_LOOKALIKES[character]


def _decode_number_word(phrase: str) -> str:
    multiplier, _, word = phrase.strip().lower().rpartition(" ")
    return NUMBER_WORDS.get(word, "") * REPEAT_COUNTS.get(multiplier, 1)


def plain_numbers(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits, dots, dashes and a leading plus to symbols in numbers of at least four digits."""
    for number in NUMBER.finditer(text):
        edits = []
        for part in NUMBER_PART.finditer(text, *number.span()):
            start, replacement = part.start(), (
                "." if part["dot"] else _decode_number_word(part[0])
            )
            if (
                replacement.isdigit()
                and edits
                and edits[-1][2].isdigit()
                and text[edits[-1][1] : start] == " "
            ):
                start -= 1
            edits.append((start, part.end(), replacement))
        n_spelled = sum(
            len(replacement) for _, _, replacement in edits if replacement.isdigit()
        )
        # A single "one" or "un" before or after a number is ordinary prose.
        is_prose = len(edits) == n_spelled == 1 and (
            edits[0][0] == number.start() or edits[0][1] == number.end()
        )
        if sum(map(str.isdigit, number[0])) + n_spelled >= MIN_DIGITS and not is_prose:
            yield from edits


def _is_likely_email(local_part: str, match: re.Match) -> bool:
    """Require extra evidence for a bare "at", which is usually prose ("look at example.com", "at one point in")."""
    if not match["spoken"]:
        return True
    is_gtld = match["top"].lower() in GENERIC_TLDS
    dots = {dot.strip().lower() for dot in DOT.findall(match["domain"])} - (
        set() if is_gtld else {"point", "."}
    )
    return (is_gtld or len(match["top"]) == 2) and bool(
        dots or match["spoken"].isupper() or not local_part.isalpha()
    )


def plain_addresses(text: str) -> Iterator[Edit]:
    """Replace each obfuscated "at" and "dot" with its symbol in likely email addresses."""
    prev_end = 0
    for match in AT_AND_DOMAIN.finditer(text):
        local_part = LOCAL_PART.search(
            text, max(prev_end, match.start() - MAX_LOCAL_PART_CHARS), match.start()
        )
        if local_part and _is_likely_email(local_part[0], match):
            yield from (
                (*dot.span(), ".") for dot in DOT.finditer(text, *local_part.span())
            )
            if match["at"] != "@":
                yield *match.span("at"), "@"
            yield from (
                (*dot.span(), ".") for dot in DOT.finditer(text, *match.span("domain"))
            )
            prev_end = match.end()


TRANSDUCERS = (
    plain_escapes,
    plain_characters,
    plain_spacing,
    plain_digits,
    plain_numbers,
    plain_addresses,
)


@dataclass(frozen=True)
class Rewrite:
    """A transducer's output. ``moves`` holds each edit's span in ``text``, followed by its span in the source."""

    text: str
    moves: list[tuple[int, int, int, int]]

    @classmethod
    def of(cls, source: str, transducer: Transducer) -> Rewrite:
        segments = []
        moves = []
        source_offset = 0
        output_offset = 0
        for start, end, replacement in transducer(source):
            segments += source[source_offset:start], replacement
            output_offset += start - source_offset
            moves.append((output_offset, output_offset + len(replacement), start, end))
            source_offset = end
            output_offset = output_offset + len(replacement)
        return cls("".join([*segments, source[source_offset:]]), moves)

    def _origin(self, position: int) -> tuple[int, int]:
        n_preceding = bisect_right(self.moves, position, key=lambda move: move[0])
        _, end, source_start, source_end = (
            self.moves[n_preceding - 1] if n_preceding else (0, 0, 0, 0)
        )
        if position < end:
            return source_start, source_end
        return source_end + position - end, source_end + position - end + 1

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text back to its span in the source."""
        return self._origin(start)[0], self._origin(end - 1)[1]


def deobfuscate(text: str) -> list[Rewrite]:
    """Apply the transducers in order and return the rewrites that changed the text."""
    rewrites = []
    for transducer in TRANSDUCERS:
        rewrite = Rewrite.of(text, transducer)
        if rewrite.moves:
            rewrites.append(rewrite)
            text = rewrite.text
    return rewrites
