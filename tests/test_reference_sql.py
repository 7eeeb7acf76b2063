"""Each job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from bidlab.plans import catalog
from bidlab.plans.sql import reference_sql

from compare import diff_rows, duck_rows

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, sample_dir, name):
    df = getattr(catalog, name)(spark, sample_dir)
    got = df.collect()
    want_cols, want = duck_rows(sample_dir, SQL[name])
    problems = diff_rows(df.columns, got, want_cols, want)
    assert not problems, "\n".join(problems)
