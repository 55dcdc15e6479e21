"""Every query that has reference SQL returns the same multiset of rows as DuckDB does over
the same Parquet tables, on the smallest tables and on the odd-row copy."""

import importlib

import pytest

from oracle import assert_same

PLAN_MODULES = ("outcomes", "people", "documented", "lookup_reports", "quality", "rollups", "agency_features", "scenarios",
                "fixed_score", "warehouse", "cases", "history", "comparisons")


def _cases():
    for m in PLAN_MODULES:
        mod = importlib.import_module("clearstat.plans." + m)
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                yield m, name[:-4].lower()


CASES = list(_cases())


@pytest.mark.parametrize("module,query", CASES, ids=[q for _, q in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_reference_sql(spark, module, query, which, request):
    folder = request.getfixturevalue("small_dir" if which == "small" else "odd_dir")
    mod = importlib.import_module("clearstat.plans." + module)
    assert_same(getattr(mod, query)(spark, folder), getattr(mod, query.upper() + "_SQL"), folder)
