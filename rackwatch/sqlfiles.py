"""Loader for the reference SQL kept beside each query's code."""

from __future__ import annotations

from pathlib import Path


def load_sql_folder(folder: Path) -> dict[str, str]:
    """Query name to SQL text for every ``.sql`` file in ``folder``."""
    return {p.stem: p.read_text() for p in sorted(folder.glob("*.sql"))}
