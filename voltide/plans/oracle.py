"""Reference SQL (DuckDB dialect) stating what each report returns.

Each ``sql/<name>.sql`` file computes one report straight from the landed tables,
registered as views under their own names.  A file may embed another report's SQL by
writing ``{other_name}``; embedding is expanded here.  Tests compare every report's
Spark result with its SQL.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z][a-z0-9_]*)\}")


def _raw(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@cache
def statement(name: str) -> str:
    """The expanded SQL of one report."""
    return _REF.sub(lambda m: statement(m.group(1)), _raw(name))


def statements() -> dict[str, str]:
    """Every report that has reference SQL, by name."""
    return {p.stem: statement(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
