"""Physical plans: no report pairs rows without a key, runs Python row by row,
or reads columns it does not use."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from verdant.operators import population
from verdant.plans import catalog

REPORTS = sorted(
    name
    for name, fn in inspect.getmembers(catalog, inspect.isfunction)
    if fn.__module__ == catalog.__name__
    and not name.startswith("_")
    and list(inspect.signature(fn).parameters) == ["spark", "root"]
    and name not in ("refreshed", "journey_of", "types_of")
)


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("report", REPORTS)
def test_no_keyless_pairing_or_row_by_row_python(spark, data_dir, report):
    plan = physical_plan(getattr(catalog, report)(spark, str(data_dir / "sf0.001")))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan, f"{report} plans a {operator}"


def test_daily_counts_read_four_journey_columns_with_pushed_filter(spark, data_dir):
    journey = catalog.journey_of(spark, str(data_dir / "sf0.001"))
    plan = physical_plan(population.daily_member_counts(journey))
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<email:string,start_dt:timestamp_ntz,lead_date:timestamp_ntz,activity_calc:string>" in plan
    assert "StringContains(email,test)" in plan
