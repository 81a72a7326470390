"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``sql/<job>.sql`` file computes a job's result over the landed tables
registered as views under their own names. The test suite runs them in DuckDB
and compares with the Spark jobs. A job's name in braces stands for its own text.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text, for every ``sql/*.sql`` file."""
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    used = re.compile(r"\{(" + "|".join(texts) + r")\}")

    def whole(text: str) -> str:
        return used.sub(lambda m: f"({whole(texts[m[1]])})", text)

    return {name: whole(text) for name, text in texts.items()}
