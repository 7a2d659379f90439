"""SQL statements (DuckDB dialect) that state what several queries return.

Each ``sql/<query>.sql`` file reads the raw tables by name. A file whose first
line is ``-- uses: _a _b`` continues the shared steps ``sql/_a.sql`` and
``sql/_b.sql`` (common table expressions), in that order. They are used to check
the Spark jobs on small extracts. The quality report's statement is built from the
declared schemas (``quality.DATA_QUALITY_SQL``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _body(text: str) -> tuple[list[str], str]:
    lines = text.strip().splitlines()
    uses: list[str] = []
    if lines and lines[0].startswith("-- uses:"):
        uses = lines[0].split(":", 1)[1].split()
        lines = lines[1:]
    body = "\n".join(x for x in lines if not x.lstrip().startswith("--") or x.strip() == "")
    return uses, body.strip()


def _built() -> dict[str, str]:
    """Statements built from parameters rather than kept as files."""
    from .quality import DATA_QUALITY_SQL

    return {"data_quality_report": DATA_QUALITY_SQL}


def statement(name: str) -> str:
    """The complete statement for query ``name``."""
    built = _built()
    if name in built:
        return built[name]
    uses, body = _body((SQL_DIR / f"{name}.sql").read_text())
    if not uses:
        return body
    parts = [_body((SQL_DIR / f"{u}.sql").read_text())[1] for u in uses]
    head = "WITH " + ",\n".join(parts)
    return head + ("\n" if body.upper().startswith("SELECT") else ",\n") + body


def all_queries() -> dict[str, str]:
    out = {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if not p.stem.startswith("_")}
    out.update(_built())
    return out
