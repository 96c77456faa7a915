"""Splitting texts into the words that BPE tokenizers merge on their own.

The patterns name their letters, digits and white space, so the standard
library can match them. That is exact for characters whose classes no Unicode
version has changed; other texts are left to the tokenizers library, whose
Unicode tables may be older or newer than Python's.
"""

from __future__ import annotations

import re
import unicodedata

# European letters and common punctuation: settled classes, case and normal forms.
SETTLED = re.compile(r"[\x00-ſ‐-‧‰-⁞€]*")
_LATIN = [chr(c) for c in range(0x180)]


def _class(kind: str) -> str:
    return "".join(re.escape(c) for c in _LATIN if unicodedata.category(c)[0] == kind)


LETTER, DIGIT, SPACE = _class("L"), _class("N"), r"\t-\r \x85\xa0"
ENDINGS = r"'s|'t|'re|'ve|'m|'ll|'d"

# Keeps white space, and one space in front of a word.
SPACED = re.compile(
    rf"{ENDINGS}| ?[{LETTER}]+| ?[{DIGIT}]+| ?[^{SPACE}{LETTER}{DIGIT}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Drops white space; every digit stands alone.
BARE = re.compile(rf"{ENDINGS}|[{LETTER}]+|[{DIGIT}]|[^{SPACE}{LETTER}{DIGIT}]+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]
