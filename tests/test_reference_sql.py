"""Every job that has reference SQL returns the same rows as DuckDB running it."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.sql import available, reference_sql
from tests.compare import diff, duckdb_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_dir, name, scale):
    location = f"{data_dir}/{scale}"
    df = getattr(jobs, name)(spark, location)
    cols, expected = duckdb_rows(location, reference_sql(name))
    assert cols == df.columns
    problems = diff([tuple(r) for r in df.collect()], expected)
    assert not problems, "\n".join(problems)
