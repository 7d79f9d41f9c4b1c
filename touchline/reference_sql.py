"""Reference SQL for jobs whose result SQL can state exactly.

Each ``touchline/plans/{job}.sql`` sits beside the job it checks and is
written for DuckDB over the warehouse tables registered as views under their
table names; the tests compare the Spark job with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"

# Jobs whose final result equals another job's: the streamed odds history ends
# equal to the batch landing of the same snapshots.
SAME_RESULT = {}


def reference_sql() -> dict[str, str]:
    sql = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
    sql.update({job: sql[other] for job, other in SAME_RESULT.items()})
    return sql
