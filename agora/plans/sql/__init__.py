"""Reference SQL for DuckDB, one file per analysis, named for what it computes.

Each file is a single ``SELECT`` over the extracts registered as views under
their table names.  The test-suite compares the Spark analyses with them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


#: The report run counts the rows of each of its analyses, so its SQL is made of theirs.
REPORT_RUN = "marketplace_report_run"


def _report_run_sql() -> str:
    from agora.plans.report import REPORT_ANALYSES

    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS analysis, count(*) AS row_count FROM ({reference_sql(name).strip().rstrip(';')}\n) x" for name in REPORT_ANALYSES
    )


def reference_sql(name: str) -> str:
    """Text of the reference SQL for analysis ``name``."""
    if name == REPORT_RUN:
        return _report_run_sql()
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all analyses with reference SQL."""
    return sorted([REPORT_RUN, *(p.stem for p in _HERE.glob("*.sql"))])
