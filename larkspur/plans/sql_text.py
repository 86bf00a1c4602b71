"""SQL statements that state what some jobs return, kept beside the jobs as ``sql/<name>.sql``.

They are written for DuckDB over the same tables, registered under their own names, and serve
as independent checks of the Spark plans. ``{name}`` inside a statement is replaced by the
statement of that name, so shared steps such as the clean items are written once.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.join(os.path.dirname(__file__), "sql")


def statement(name: str) -> str:
    """The statement ``sql/<name>.sql`` with every ``{other}`` replaced by that statement."""
    with open(os.path.join(_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    for ref in sorted(set(re.findall(r"\{([a-z_]+)\}", text))):
        if os.path.exists(os.path.join(_DIR, f"{ref}.sql")):
            text = text.replace("{" + ref + "}", statement(ref))
    return text


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_DIR) if f.endswith(".sql"))
