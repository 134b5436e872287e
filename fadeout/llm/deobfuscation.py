"""Rewrite rules that reverse common PII obfuscations while tracking source offsets."""

import bisect
import functools
import html
import re
import unicodedata
from collections.abc import Callable
from typing import NamedTuple

# The English number words below a hundred, and their values.
DIGIT_WORDS = (
    "zero",
    "one",
    "two",
    "three",
    "four",
    "five",
    "six",
    "seven",
    "eight",
    "nine",
)
_TEENS = "ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen".split()
_TENS = "twenty thirty forty fifty sixty seventy eighty ninety".split()
NUMBER_WORDS = dict(
    zip((*DIGIT_WORDS, *_TEENS, *_TENS), (*range(20), *range(20, 100, 10)))
)

# Homoglyphs of ASCII that Unicode normalisation does not fold: Cyrillic, Greek, punctuation.
_LOOKALIKES = {
    "асԁеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУ": "acdehijopqswxyABCEHIJKMOPSTXY",
    "αικοτυνΑΒΕΗΙΚΜΝΟΡΤΧΥΖ": "aikotuvABEHIKMNOPTXYZ",
    "‐‑‒–−。｡": "-----..",
}
# Letters that look like digits within a number.
_LETTERS_AS_DIGITS = str.maketrans("OoIl", "0011")
_MULTIPLIERS = {"double": 2, "triple": 3}
# Soft hyphen, zero-width characters and direction marks.
_INVISIBLE = r"[\xAD\u200B-\u200F\u202A-\u202E\u2060-\u2064\uFEFF]"

_UNUSUAL_CHAR = r"[^\x00-\x7F\xC0-\xFF]"
_DIGIT_WORD = rf"\b(?:{'|'.join(DIGIT_WORDS)})\b"
_OPEN, _CLOSE = r"[(\[{<] ?", r" ?[)\]}>]"
_GAP = r"\s{0,3}"
_DOT = rf"{_GAP}{_OPEN}(?:dot|\.){_CLOSE}{_GAP}| dot | ?(?:_dot_|-dot-) ?"
_AT = rf"{_GAP}{_OPEN}(?:at|@){_CLOSE}{_GAP}| (?:@|_at_|-at-) |%40"

# A digit is added to a hundred only after "and": "eight hundred five" starts a phone number.
_UNIT = f"(?:{'|'.join(DIGIT_WORDS[1:])})"
_TWO_DIGITS = rf"(?:{'|'.join(_TEENS)}|(?:{'|'.join(_TENS)})(?:[ -]{_UNIT})?)\b"
_LARGER_NUMBER = rf"\b(?:({_UNIT})[ -]hundred\b((?: and)? {_TWO_DIGITS}| and {_UNIT}\b)?|({_TWO_DIGITS}))"
# A spelled-out digit also consumes the separator before the next digit or spelled-out group.
_SPELLED_GROUP = (
    rf"{_DIGIT_WORD}[ -](?:{'|'.join((*DIGIT_WORDS, 'oh', *_MULTIPLIERS))})\b"
)
_SPELLED_DIGIT = (
    rf"(?:(?<=[0-9])[ -])?({_DIGIT_WORD})"
    rf"(?:[ -](?=[0-9]|{_DIGIT_WORD})|,?{_GAP}(?={_SPELLED_GROUP}))?"
)
# A dot between spaces usually ends a sentence, unless it is in a domain or an IP address.
_SPACED_DOTS = (
    r"@(?:[a-z0-9-]{1,63}+ \. ){1,5}(?-i:[a-z]{2,4})\b"
    r"|\b[0-9]{1,3}(?: (?:\.|point) [0-9]{1,3}){3}\b"
)

# A bare "at" is common in English, so require a second email signal: an obfuscated dot, a mail
# provider, "AT" after a lowercase name, a username with two parts or a digit, or a cue such as
# "write to".
_DOMAIN_LOOKAHEAD = (
    r"(?=[a-z0-9-]{1,63}+(?:\.[a-z0-9-]{1,63}+){1,5}+(?<=[a-z]{2})(?!@))"
)
_BARE_AT = (
    rf"(?: at |_at_|-at-)(?=[a-z0-9.-]{{1,63}}?(?:{_DOT})[a-z])"
    rf"| at (?=[a-z]{{0,10}}mail|icloud|outlook|yahoo){_DOMAIN_LOOKAHEAD}"
    rf"|(?-i:(?<=[a-z0-9]) AT ){_DOMAIN_LOOKAHEAD}"
)
_EMAIL_CONTEXT = (
    r"\b(?:(?<=mail )|(?<=mail: )|(?<=write to ))(?!(?:me|us|you|him|her|them|it) )"
)
_NAME_AND_BARE_AT = rf"((?<=[a-z])[._0-9][a-z0-9]{{0,63}}+|{_EMAIL_CONTEXT}[a-z]++) at {_DOMAIN_LOOKAHEAD}"

# Text that does not match this RE2 pattern contains no identifiers, even after normalisation.
PII_PREFILTER_PATTERN = (
    rf"[0-9@]|&#|{_UNUSUAL_CHAR}"
    rf"|(?i:{_DIGIT_WORD}|\bdot\b|_dot_|[_-]at[_-]|{_OPEN}(?:at|\.)| at [a-z-]+\.[a-z-])"
    rf"|(?i:\b{_TWO_DIGITS}\W+(?:{_TWO_DIGITS}|point|oh|{'|'.join(_MULTIPLIERS)}))"
)


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class NormalisedText:
    """Deobfuscated ``text`` whose spans can be mapped back to source offsets."""

    def __init__(self, source: str):
        self.text = source
        self._edits_by_step = [self._apply(*rule) for rule in _compile_rewrite_rules()]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span corresponding to ``text[start:end]``."""
        for edits in reversed(self._edits_by_step):
            start = _origin(edits, start)[0]
            end = _origin(edits, end - 1)[1]
        return start, end

    def _apply(
        self, pattern: re.Pattern, rewrite: Callable[[re.Match], str]
    ) -> list[_Edit]:
        """Apply a rewrite rule and return its edits. Same-length replacements map one-to-one."""
        edits = []

        def replace(match: re.Match) -> str:
            replacement = rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(_Edit(start, start + len(replacement), *match.span()))
            return replacement

        self.text = pattern.sub(replace, self.text)
        return edits


def _origin(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map the character at ``position`` to its span before ``edits`` were applied."""
    if insertion_point := bisect.bisect_right(
        edits, position, key=lambda edit: edit.start
    ):
        edit = edits[insertion_point - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _homoglyphs() -> dict[int, str]:
    """Build a table translating Unicode digits, compatibility forms and homoglyphs to ASCII."""
    table = {}
    for code_point in range(0x80, 0x20000):
        normalised = unicodedata.normalize("NFKC", chr(code_point))
        replacement = str(unicodedata.decimal(chr(code_point), normalised))
        if len(replacement) == 1 and replacement.isascii():
            table[code_point] = replacement
    for lookalikes, ascii_chars in _LOOKALIKES.items():
        table.update(zip(map(ord, lookalikes), ascii_chars, strict=True))
    return table


def _normalise_digit_lookalikes(match: re.Match) -> str:
    """Convert lookalike letters to digits if at least half of the word is already digits."""
    word = match[0]
    is_number = 2 * sum(map(str.isdigit, word)) >= len(word)
    return word.translate(_LETTERS_AS_DIGITS) if is_number else word


def _spell_out_digits(match: re.Match) -> str:
    """Rewrite a spelled-out number as single-digit words for the next rule to convert."""
    hundreds, *rest = (group.lower() for group in match.groups(""))
    remainder = sum(
        NUMBER_WORDS.get(word, 0) for word in re.split("[ -]", "".join(rest))
    )
    number = 100 * NUMBER_WORDS.get(hundreds, 0) + remainder
    return " ".join(DIGIT_WORDS[int(digit)] for digit in str(number))


def _expand_repeated_digit(match: re.Match) -> str:
    return match[2] * _MULTIPLIERS[match[1].lower()]


def _replace_oh_with_zero(match: re.Match) -> str:
    return "0" * match[0].lower().count("oh")


@functools.cache
def _compile_rewrite_rules() -> list[tuple[re.Pattern, Callable[[re.Match], str]]]:
    homoglyphs = _homoglyphs()
    rules = {
        r"&#(?:[0-9]{2,3}|x[0-9a-f]{2});": lambda match: html.unescape(match[0]),
        f"{_INVISIBLE}+": lambda _: "",
        f"{_UNUSUAL_CHAR}+": lambda match: match[0].translate(homoglyphs),
        r"\b(?-i:[0-9OoIl]{2,19})\b": _normalise_digit_lookalikes,
        _LARGER_NUMBER: _spell_out_digits,
        _SPELLED_DIGIT: lambda match: str(NUMBER_WORDS[match[1].lower()]),
        r"(?:(?<=[0-9]),?[ -]|\b)(double|triple)[ -]([0-9])": _expand_repeated_digit,
        r"(?<=[0-9]),?(?:[ -]oh){1,9},?[ -](?=[0-9])": _replace_oh_with_zero,
        rf"(?:\bplus|{_OPEN}plus{_CLOSE}) ?(?=[0-9])": lambda _: "+",
        _NAME_AND_BARE_AT: lambda match: f"{match[1]}@",
        f"{_AT}|{_BARE_AT}": lambda _: "@",
        _DOT: lambda _: ".",
        _SPACED_DOTS: lambda match: ".".join(match[0].split()[::2]),
    }
    return [
        (re.compile(pattern, re.I | re.ASCII), rewrite)
        for pattern, rewrite in rules.items()
    ]
