"""End-to-end jobs: each reads its ``source``, composes operators, publishes its outputs and returns its main result.

Jobs that write take an ``output`` folder, which is opened as a ``loadcrest.sinks.store.Store`` and defaults to a
new folder under ``spark.checkpoint.dir``. If a job's result can be expressed in plain SQL, the equivalent DuckDB
query is stored in ``sql/`` under the job's name, and the tests validate the job against it.
"""

from importlib import resources


def get_equivalent_sql(job_name: str) -> str:
    """Return the SQL query that produces the same rows as the named job with its default settings."""
    return (
        resources.files(__name__)
        .joinpath("sql", f"{job_name}.sql")
        .read_text(encoding="utf-8")
    )
