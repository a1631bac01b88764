"""Every job that ships reference SQL returns what DuckDB computes from the SQL.

The SQL states each result independently of Spark (exact rounding through
integer arithmetic, UTC calendar fields, explicit NULL handling), over the
two smallest table sets and the copy with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from conftest import data_root, duck
from compare import rows_equal
from stratus.plans import analysis, ingest, reference_sql, reference_sql_names

ORDERED = {
    "daily_summary",
    "condition_summary",
    "region_means",
    "season_means",
    "city_counts",
    "description_counts",
    "unmapped_codes",
    "description_repair_audit",
    "hottest_cities",
    "coldest_cities",
    "preview_rows",
    "temperature_series",
    "location_seed",
}


def job(name):
    for module in (analysis, ingest):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", reference_sql_names())
def test_matches_reference_sql(spark, name, folder):
    data_dir = f"{data_root()}/{folder}"
    df = job(name)(spark, data_dir)
    actual = df.collect()
    expected = duck(data_dir).execute(reference_sql(name)).fetchall()
    ok, diff = rows_equal(actual, expected, ordered=name in ORDERED)
    assert ok, f"{name} on {folder}: {diff}"


@pytest.mark.parametrize("name", reference_sql_names())
def test_reference_sql_columns(spark, name, small_dir):
    df = job(name)(spark, small_dir)
    cursor = duck(small_dir).execute(reference_sql(name))
    assert [c[0] for c in cursor.description] == df.columns
