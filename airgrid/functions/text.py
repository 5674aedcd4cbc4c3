"""Accent folding, match keys and cleanup for English and Vietnamese text."""

from __future__ import annotations

import unicodedata

# The Vietnamese vowels, and the five tone marks: grave, acute, tilde, hook above, dot below.
_VOWELS = "aăâeêioôơuưy"
_TONES = tuple(map(chr, (0x0300, 0x0301, 0x0303, 0x0309, 0x0323)))
_COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))

# Characters that are invalid in XML 1.0, even as character references.
XML_FORBIDDEN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"


def _build_unaccent_map() -> dict[str, str]:
    lowercase_map = {"đ": "d"}
    for vowel in _VOWELS:
        for tone in ("", *_TONES):
            letter = unicodedata.normalize("NFC", vowel + tone)
            if not letter.isascii():
                lowercase_map[letter] = unicodedata.normalize("NFD", vowel)[0]
    return lowercase_map | {
        letter.upper(): unaccented.upper()
        for letter, unaccented in lowercase_map.items()
    }


_UNACCENT_MAP = _build_unaccent_map()


def fold(text: str) -> str:
    """Convert Vietnamese letters to ASCII and remove combining marks, preserving case."""
    accented = "".join(_UNACCENT_MAP)
    unaccented = "".join(_UNACCENT_MAP.values())
    return f"translate({text}, '{accented}{_COMBINING_MARKS}', '{unaccented}')"


def match_key(text: str) -> str:
    """Normalize a name or code for comparison: strip accents, lowercase and trim trailing spaces."""
    return f"rtrim(lower({fold(text)}))"


def words(text: str) -> str:
    """Split the match key of ``text`` into an array of alphanumeric tokens."""
    return f"regexp_extract_all({match_key(text)}, '[a-z0-9]+', 0)"


def is_blank(text: str) -> str:
    """Check whether ``text`` is null, empty or contains only spaces, tabs and line breaks."""
    return rf"coalesce({text} NOT RLIKE r'[^ \t\r\n]', true)"


def tidy(text: str) -> str:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    return rf"trim(regexp_replace({text}, r'[ \t\r\n]{{2,}}|[\t\r\n]', ' '))"


def xml_safe(text: str) -> str:
    """Remove characters that are invalid in XML."""
    return f"regexp_replace({text}, r'{XML_FORBIDDEN}', '')"
