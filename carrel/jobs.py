"""Registry of all reports and jobs, and the reference SQL that defines their expected output."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from carrel.models import (
    communities,
    demand,
    lapse,
    loan_length,
    recommendations,
    segments,
)
from carrel.plans import (
    archive,
    audit,
    backfill,
    consolidation,
    csv_load,
    cube,
    dumps,
    history,
    indexing,
    layouts,
    maintenance,
    member_merge,
    open_data,
    scripts,
    snapshots,
)
from carrel.reports import (
    affinity,
    authors,
    catalog,
    daily,
    durations,
    estimates,
    members,
    monthly,
    quality,
    retention,
    series,
    trends,
)
from carrel.streaming import changes, loans

Job = Callable[..., DataFrame]

_MODULES = (
    *(monthly, members, authors, catalog, trends, daily, retention, durations, quality),
    *(estimates, affinity, series),
    *(scripts, backfill, layouts, csv_load, audit, maintenance),
    *(consolidation, archive, member_merge, history, cube),
    *(indexing, dumps, snapshots, open_data),
    *(loans, changes),
    *(recommendations, communities, segments, lapse, loan_length, demand),
)

# A job is a function whose first two parameters are ``spark`` and ``source``.
JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
}


def load_equivalent_sql(job: Job) -> str | None:
    """Load the DuckDB SQL equivalent of a job run with default options, or None if it has none.

    The file is in the ``sql`` directory next to the job's module. Tests check the job against it.
    """
    sql_path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
