"""Named jobs: each reads a folder of platform tables and returns one result DataFrame."""

from pathlib import Path


def reference_sql() -> dict[str, str]:
    """DuckDB SQL stating what a query returns, one ``<query>.sql`` file beside the plan modules.

    The SQL reads the platform tables as views under their own names.
    """
    return {p.stem: p.read_text() for p in sorted(Path(__file__).parent.glob("*.sql"))}
