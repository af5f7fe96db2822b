"""Reference results of the jobs as DuckDB SQL, used to check the Spark jobs.

Each ``sql/<job>.sql`` states what the job returns over the tables registered
as views under their own names (``sensor_topic``, ``allow_id_feed``, ...).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(job: str) -> str:
    """The reference SQL text of ``job``."""
    return (SQL_DIR / f"{job}.sql").read_text()


def jobs_with_reference() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
