"""DuckDB statements stating what the jobs return, used to test them.

Each ``sql/<name>.sql`` file may include another as ``{other}``, which is
inlined as a subquery.  The statements read views named after
the feed tables (``view_logs``, ``app_categories``, ...).
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def statement(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{([a-z][a-z_0-9]*)\}", lambda m: statement(m.group(1)), body).strip()


def names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
