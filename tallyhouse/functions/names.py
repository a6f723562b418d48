"""Quoting of column names for use in SQL expressions."""

from __future__ import annotations


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"
