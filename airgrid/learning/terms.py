"""Tokenization of programme text for model features."""

from __future__ import annotations

from airgrid.functions.text import words

_TEXT_FIELDS = ("title", "subtitle", "short_summary", "summary")


def text_terms() -> str:
    """Extract English words and Vietnamese syllables. Vietnamese accents are preserved because they affect meaning."""
    english_columns, vietnamese_columns = (
        ", ".join(f"{field}_{language}" for field in _TEXT_FIELDS)
        for language in ("en", "vi")
    )
    syllables = rf"regexp_extract_all(lower(concat_ws(' ', {vietnamese_columns})), r'[\p{{L}}\p{{M}}\d]+', 0)"
    english_text = f"concat_ws(' ', {english_columns})"
    return f"concat({words(english_text)}, {syllables})"
