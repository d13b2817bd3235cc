"""Independent SQL statements of what some jobs return.

Each ``<job>.sql`` file beside this module states a job's result in plain
SQL (DuckDB dialect) over the delivered tables, registered as views under
their table names, at the default report date.  They serve as test
oracles: the Spark job and the SQL must give the same rows.  ``{job}`` in
a statement stands for the rows of that job's own statement.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(job: str) -> str:
    text = resources.files(__package__).joinpath(f"{job}.sql").read_text()
    return re.sub(r"\{([a-z]\w*)\}", lambda part: f"({reference_sql(part[1])})", text)


def jobs_with_reference_sql() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
