"""Helpers to compose the reference SQL kept beside each operator.

The SQL texts are independent statements of what the operators compute,
written for a DuckDB-compatible engine over views named like the input
tables; the test suite runs them and compares results with the Spark jobs.
"""

from __future__ import annotations


def with_ctes(final: str, **ctes: str) -> str:
    """``WITH name AS (sql), ... final`` in the given order."""
    parts = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {parts}\n{final}"


def values_table(rows, columns: tuple[str, ...]) -> str:
    """A literal ``SELECT * FROM (VALUES ...) AS t(cols)`` for small lookups."""
    def lit(v):
        return "'" + str(v).replace("'", "''") + "'"

    body = ", ".join("(" + ", ".join(lit(v) for v in row) + ")" for row in rows)
    return f"SELECT * FROM (VALUES {body}) AS t({', '.join(columns)})"
