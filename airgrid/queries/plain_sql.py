"""Reference implementations of the queries in DuckDB SQL, as a cross-check that shares no code with them.

Each file in ``sql`` is named after its query and may use the macros in ``sql/shared``: ``{name}`` expands to
that file's contents, and ``{name:x}`` also substitutes ``x`` for its ``@`` placeholder.
"""

from __future__ import annotations

from importlib.resources import files
from importlib.resources.abc import Traversable

_SQL_FOLDER = files(__package__) / "sql"


class _SqlMacro:
    def __init__(self, source: Traversable) -> None:
        self._source = source

    def __format__(self, argument: str) -> str:
        return f"({_expand_macros(self._source).replace('@', argument)})"


def _list_sql_files(folder: Traversable) -> dict[str, Traversable]:
    return {
        file.name.removesuffix(".sql"): file
        for file in folder.iterdir()
        if file.name.endswith(".sql")
    }


def _expand_macros(source: Traversable) -> str:
    macros = {
        name: _SqlMacro(file)
        for name, file in _list_sql_files(_SQL_FOLDER / "shared").items()
    }
    lines = source.read_text(encoding="utf-8").splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).format_map(
        macros
    )


def load_sql_queries() -> dict[str, str]:
    """Map each query name to a self-contained SQL statement that reads from views named after the tables."""
    return {
        name: _expand_macros(file)
        for name, file in sorted(_list_sql_files(_SQL_FOLDER).items())
    }
