"""Every job with reference SQL returns the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same

MODULES = ["gold_reports", "trip_checks", "medallion_jobs", "zone_jobs", "history_jobs"]


def _cases():
    out = []
    for m in MODULES:
        mod = importlib.import_module(f"tripflow.jobs.{m}")
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and hasattr(mod, attr[:-4].lower()):
                out.append((m, attr[:-4].lower()))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", _cases())
def test_matches_reference_sql(spark, module, name, folder):
    mod = importlib.import_module(f"tripflow.jobs.{module}")
    tables = os.path.join(data_root(), folder)
    assert_same(getattr(mod, name)(spark, tables), tables, getattr(mod, name.upper() + "_SQL"))
