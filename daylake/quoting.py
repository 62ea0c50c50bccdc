"""Quoting helpers for identifiers and paths in DDL statements."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(*parts: str) -> str:
    """Return a dot-separated SQL identifier with each part quoted in backticks."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def column_list(names: Iterable[str]) -> str:
    return ", ".join(identifier(name) for name in names)


def string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
