"""Each run that has reference SQL returns the same rows as that SQL in DuckDB, at sf0.01."""

import duckdb
import pytest

from ledgerflow.plans import runs
from ledgerflow.schemas import TABLES

from .compare import duck_rows, spark_rows

SQL = runs.reference_sql()


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    folder = f"{data_dir}/sf0.01"
    for name in TABLES:
        try:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        except duckdb.Error:
            pass
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_run_matches_reference_sql(spark, data_dir, duck, name):
    cols, got = spark_rows(getattr(runs, name)(spark, f"{data_dir}/sf0.01"))
    want = duck_rows(duck, SQL[name], cols)
    assert len(got) == len(want)
    assert got == want
