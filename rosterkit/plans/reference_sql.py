"""DuckDB reference SQL kept beside the code it describes, one ``<query>.sql`` file each.

The SQL restates what a query returns over the stored tables registered as
views under their table names, with default parameters.  It serves as an
independent statement for testing; the Spark jobs never run it.
"""

from __future__ import annotations

from pathlib import Path

_FOLDERS = ("plans", "operators", "sources", "streaming")


def reference_sql() -> dict[str, str]:
    base = Path(__file__).resolve().parent.parent
    out: dict[str, str] = {}
    for folder in _FOLDERS:
        for path in sorted((base / folder).glob("*.sql")):
            out[path.stem] = path.read_text()
    return out
