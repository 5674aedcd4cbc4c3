"""Derived programme codes, row identifiers and image URLs."""

from __future__ import annotations

from airgrid.functions.sql import literal
from airgrid.functions.text import fold


def program_code(title_en: str, genre_id: str) -> str:
    """Derive a fallback code for a programme that has no supplier code."""
    return f"concat({fold(title_en)}, '_', {genre_id})"


def row_uuid(table_name: str, *key_parts: str) -> str:
    """Build a name-based UUID from a row's key, so it is stable across task retries and reruns."""
    prefixed_parts = (
        f"coalesce(concat(length({part}), ':', {part}), '')" for part in key_parts
    )
    digest = f"md5(concat_ws('/', {literal(table_name)}, {', '.join(prefixed_parts)}))"
    return f"regexp_replace({digest}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.{{12}})', '$1-$2-3$3-8$4-$5')"


def resolve_image_url(url: str, host: str) -> str:
    """Prefix a relative ``url`` with ``host``, leaving null, empty and absolute URLs unchanged."""
    absolute_url = (
        f"concat({literal(host.rstrip('/') + '/')}, trim(LEADING '/' FROM {url}))"
    )
    return rf"if({url} RLIKE r'(?i)\A(https?://|\z)', {url}, {absolute_url})"
