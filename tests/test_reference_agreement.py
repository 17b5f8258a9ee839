"""Every report with a reference statement returns exactly that statement's rows
on the smallest sample and on the sample with nulls, repeats and odd keys."""

from __future__ import annotations

import pytest
from frames import diff, duck_connection, duck_rows, spark_rows

from verdant.operators.reference_sql import available, reference_sql
from verdant.plans import catalog

REPORTS = available()


@pytest.fixture(scope="module")
def duck(spark, data_dir, tmp_path_factory):
    connections = {}
    for name in ("sf0.001", "odd"):
        connections[name] = duck_connection(str(data_dir / name))
        finished = tmp_path_factory.mktemp(name) / "journey"
        catalog.journey_of(spark, str(data_dir / name)).write.parquet(str(finished))
        connections[name].execute(f"CREATE VIEW journey AS SELECT * FROM read_parquet('{finished}/*.parquet')")
    return connections


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference(spark, data_dir, duck, sample, report):
    df = getattr(catalog, report)(spark, str(data_dir / sample))
    columns = [c for c in df.columns if not c.startswith("_")]
    got = spark_rows(df, columns)
    want = duck_rows(duck[sample], reference_sql(report), columns)
    assert got == want, diff(got, want)
