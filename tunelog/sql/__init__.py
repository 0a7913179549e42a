"""Reference SQL for the model and the questions, written for DuckDB over the raw tables.

Each ``.sql`` file here states one result set-wise, as plain SQL over views
named after the raw tables (``scrobbles``, ``profiles``, ...). The tests run
them in DuckDB and compare with the Spark implementation. ``clean_tables.sql``
defines the four normalised tables as CTEs; :func:`statement` prefixes it to
the questions that read them, and ``feed_plays.sql`` the plays merged from the
delivered feed.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def statement(name: str) -> str:
    """Runnable SQL for ``name``, with the clean-table CTEs prefixed when it reads them."""
    body = text(name)
    if body.lstrip().startswith("-- reads feed plays"):
        rest = body.split("\n", 1)[1]
        return text("clean_tables") + text("feed_plays") + rest
    if body.lstrip().startswith("-- reads clean tables"):
        rest = body.split("\n", 1)[1]
        return text("clean_tables") + ("" if rest.lstrip().startswith(",") else "\n") + rest
    return body


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in ("clean_tables", "feed_plays"))
