"""Every standard job that has a SQL statement of its result matches it,
on the sf0.01 tables and on the odd tables."""

import pytest

from tests.compare import assert_same, duck
from vigil.plans import cleaning, logs, profiling, reporting, rules, validation, versions

MODULES = [validation, cleaning, reporting, logs, profiling, rules, versions]


def pairs():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if attr.endswith("_SQL") and not attr.endswith("_PART_SQL"):
                job = getattr(mod, attr[: -len("_SQL")].lower() + "_job", None)
                if job is not None:
                    out.append((attr[: -len("_SQL")].lower(), job, getattr(mod, attr)))
    return sorted(out, key=lambda p: p[0])


PAIRS = pairs()


def test_most_jobs_have_sql():
    assert len(PAIRS) >= 50


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql(spark, sf, name, job, sql):
    assert_same(job(spark, sf), duck(sf), sql)


@pytest.mark.parametrize("name,job,sql", PAIRS, ids=[p[0] for p in PAIRS])
def test_job_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), duck(odd), sql)
