"""DuckDB statements of what the relational jobs return, used to test them.

Each statement reads the input tables under their own names and returns the
job's columns.  The statements live beside the jobs they state; this module
only collects them by job name.
"""

from __future__ import annotations

from phenoflow.operators.grid import daily_coverage_sql
from phenoflow.operators.ingest import GRID_INDEX_SQL, LOCATION_IDS_SQL, OBSERVATIONS_SQL
from phenoflow.operators.requests import VALIDATE_RUN_REQUESTS_SQL
from phenoflow.sources.readings import FILE_AUDIT_SQL, READINGS_VALIDATION_SQL


def reference_sql() -> dict[str, str]:
    """Job name to DuckDB statement, for the jobs whose result SQL states exactly."""
    return {
        "load_observations": OBSERVATIONS_SQL,
        "location_ids": LOCATION_IDS_SQL,
        "grid_index": GRID_INDEX_SQL,
        "daily_coverage": daily_coverage_sql(OBSERVATIONS_SQL),
        "readings_validation": READINGS_VALIDATION_SQL,
        "file_audit": FILE_AUDIT_SQL,
        "validate_run_requests": VALIDATE_RUN_REQUESTS_SQL,
    }
