"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file computes the query's result straight from the store
tables, registered as views under their table names. The tests compare the Spark
plans with these statements.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every .sql file in this folder.

    A statement may use another one as a subquery by writing its name in braces,
    e.g. ``WITH facts AS ({ivi_facts})``.
    """
    texts = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    resolved: dict[str, str] = {}

    def resolve(name: str) -> str:
        if name not in resolved:
            text = texts[name]
            for other in texts:
                token = "{" + other + "}"
                if token in text:
                    text = text.replace(token, resolve(other))
            resolved[name] = text
        return resolved[name]

    return {name: resolve(name) for name in texts}
