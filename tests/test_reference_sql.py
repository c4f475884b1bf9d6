"""Each log report against its DuckDB reference SQL, on two table sets."""

import pytest
from compare import diff_rows, duck

from geotone.plans import feed_jobs, ingest, log_jobs, refresh, sql

JOB_MODULES = (log_jobs, feed_jobs, ingest, refresh)


def job(name):
    return next(getattr(m, name) for m in JOB_MODULES if hasattr(m, name))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sql.names())
def test_matches_reference_sql(spark, data_root, tables, name):
    root = f"{data_root}/{tables}"
    df = job(name)(spark, root)
    result = duck(root).execute(sql.load(name))
    assert [c[0] for c in result.description] == df.columns
    assert diff_rows(df.collect(), result.fetchall(), df.columns) == []
