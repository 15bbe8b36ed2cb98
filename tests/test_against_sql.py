"""Every job with SQL stating its result returns the same rows as DuckDB on the same tables."""

import importlib
import os

import pytest

from tests.oracle import compare

MODULES = ["violations", "reports", "exports", "detection", "quality", "refresh"]


def _pairs():
    out = []
    for name in MODULES:
        module = importlib.import_module(f"roadstats.jobs.{name}")
        for attr in sorted(dir(module)):
            job = attr[:-4].lower()
            if attr.endswith("_SQL") and hasattr(module, job):
                out.append((name, job, attr))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,job,sql", _pairs())
def test_job_matches_sql(spark, data_root, scale, module, job, sql):
    mod = importlib.import_module(f"roadstats.jobs.{module}")
    root = os.path.join(data_root, scale)
    same, message = compare(getattr(mod, job)(spark, root), root, getattr(mod, sql))
    assert same, message
