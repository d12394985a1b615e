"""Reference implementations of the queries in DuckDB SQL, written for clarity rather than scale.

The statements are in the ``sql`` folder of each query's package. They read the input tables by name
and may use the relations in ``models/sql/_common.sql``. Tests validate the Spark jobs against them.
"""

from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_statements() -> dict[str, str]:
    """Return complete, runnable SQL statements keyed by query name."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/[a-z]*.sql"))
    return {
        file.stem: with_common_relations(file.read_text(encoding="utf-8"))
        for file in files
    }


def with_common_relations(query: str) -> str:
    """Prepend the shared relations to a query."""
    common_sql = (_PACKAGE_DIR / "models/sql/_common.sql").read_text(encoding="utf-8")
    return f"{common_sql}SELECT * FROM (\n{query})"
