"""DuckDB SQL stating what several reports return, one file per report.

Each file reads the feed's tables as views under their own names. The tests
run them beside the Spark jobs and compare the results.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str | None:
    path = resources.files(__name__).joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def reference_sql(name: str) -> str | None:
    """The SQL text for report ``name``, or None when it has none.

    A file may name a shared block as ``{{block}}``; the block is read from
    ``_block.sql`` (the decoded messages, for reports over the topic).
    """
    text = _read(name)
    if text is None:
        return None
    while "{{" in text:
        start = text.index("{{")
        end = text.index("}}", start)
        block = text[start + 2 : end]
        text = text[:start] + (_read("_" + block) or "").strip() + text[end + 2 :]
    return text


def available() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
