"""Reference SQL for DuckDB: an independent statement of what each job returns.

Each ``<job>.sql`` file computes the same result as the job of that name,
straight from the ``accounts``, ``merchants`` and ``txn_feed`` tables. Files
that need the star model start with ``WITH {star_model}``; the model itself
is derived in ``star_model.sql``. Tests run these statements with DuckDB and
compare them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and p.name != "star_model.sql"
    )


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    text = _read(name)
    if "{star_model}" in text:
        text = text.replace("{star_model}", _read("star_model").strip())
    return text
