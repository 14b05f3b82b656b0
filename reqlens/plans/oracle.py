"""DuckDB statements that state what a query returns, for testing the Spark jobs.

Each statement is a ``.sql`` file beside the operator module that computes
the query, named after the query. It reads views named after the log tables
(``request_logs``, ``log_messages``, ...) and returns the query's columns.
"""

from importlib import resources

_PACKAGES = ("reqlens.operators",)


def oracle_statements() -> dict[str, str]:
    """Query name to DuckDB SQL, for every statement shipped with the library."""
    out = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
