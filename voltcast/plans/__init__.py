"""Named jobs over a folder of stored tables.

Each job is a function ``(spark, data_dir, **parameters) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes operators into one lazy plan. Jobs
whose result can be stated in SQL ship that SQL beside them (``sql/<job>.sql``) as an
independent statement of the same result.
"""

from __future__ import annotations

import os

_SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_sql(name: str) -> str:
    """The SQL statement of a job's result, over views named after the tables."""
    with open(os.path.join(_SQL_DIR, f"{name}.sql")) as f:
        return f.read()
