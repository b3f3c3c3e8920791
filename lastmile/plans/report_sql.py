"""Each report stated as one SQL statement, in DuckDB-compatible SQL.

Each ``sql/<report>.sql`` file states what a report returns, directly from
its definition, over views named after the tables (shipments, hubs,
shippers, time_slots, run_requests, shipment_updates).  The test suite runs
them in DuckDB and compares the answers with the Spark reports.  ``$day``,
``$start``, ``$end`` and similar placeholders are the job parameters.
"""

from __future__ import annotations

from datetime import date, timedelta
from pathlib import Path
from string import Template

from lastmile import config

SQL_DIR = Path(__file__).with_name("sql")


def default_parameters() -> dict[str, str]:
    day = config.DEFAULT_REPORT_DAY
    return {
        "day": day.isoformat(),
        "next_day": (day + timedelta(days=1)).isoformat(),
        "start": config.ACTIVITY_START.isoformat(),
        "end": config.ACTIVITY_END.isoformat(),
        "last_full_day": config.LAST_FULL_DAY.isoformat(),
        "snapshot_end": config.SNAPSHOT_END,
    }


def report_sql(name: str, **params) -> str:
    """The SQL of report ``name`` with its parameters filled in."""
    values = {**default_parameters(), **{k: (v.isoformat() if isinstance(v, date) else str(v)) for k, v in params.items()}}
    return Template((SQL_DIR / f"{name}.sql").read_text()).substitute(values)


def report_statements(**params) -> dict[str, str]:
    """The SQL statement of every report that has one, by report name."""
    return {p.stem: report_sql(p.stem, **params) for p in sorted(SQL_DIR.glob("*.sql"))}
