"""Series cut into blocks give the same positions, filled values and quartiles as whole ones."""

import math

import pytest
from pyspark.sql import functions as F

from tickcast.operators.long_series import exact_quantiles, large_iqr_fences, number_and_fill
from tickcast.operators.outliers import iqr_fences
from tickcast.operators.series import forward_fill, row_position
from tickcast.plans import bar_jobs

SERIES = {
    "one long": "select 'A' as ticker, id as at, if(id % 7 < 5, null, sin(id) * id) as a, if(id = 3, 1.5D, null) as b from range(5000)",
    "gaps longer than a block": "select if(id % 3 = 0, null, 'B') as ticker, id as at, if(id in (0, 1, 4000), id * 1D, null) as a, null * 1D as b from range(5000)",
    "empty": "select 'A' as ticker, id as at, 1D as a, 2D as b from range(0)",
}
VALUES = {
    "even": "select 'A' as ticker, sin(id) * 1000 as value from range(20000)",
    "outliers and copies": "select if(id % 5 = 0, null, 'A') as ticker, case when id % 3 = 0 then 7D when id % 1000 = 1 then -1e300D when id % 11 = 0 then null else exp(id % 600) end as value from range(20000)",
    "short": "select ticker, value from values ('A', 1D), ('A', 2D), ('A', 3D), ('A', 4D), ('A', 100D), ('B', 5D), ('C', null) as t(ticker, value)",
    "empty": "select 'A' as ticker, 1D as value from range(0)",
}


@pytest.mark.parametrize("case", SERIES)
def test_positions_and_fill(spark, case):
    table = spark.sql(SERIES[case])
    got = number_and_fill(table, ["a", "b"], order="at", block_rows=300)
    want = row_position(forward_fill(table, ["a", "b"], order="at"), order="at", length=None)
    assert got.columns == want.columns and got.count() == want.count() == table.count()
    assert got.exceptAll(want).isEmpty()


@pytest.mark.parametrize("case", VALUES)
def test_quartiles(spark, case):
    table = spark.sql(VALUES[case])
    want = {r.ticker: r for r in iqr_fences(table).collect()}
    for most in (50, 1_000_000):
        got = large_iqr_fences(table, most=most).collect()
        assert {r.ticker for r in got} == set(want) and len(got) == len(want)
        for r in got:
            assert all(math.isclose(x, y, rel_tol=1e-12) for x, y in zip(r[1:], want[r.ticker][1:])), (r, want[r.ticker])


def test_ends_and_median(spark):
    table = spark.range(1001).select(F.lit(1).alias("ticker"), (F.col("id") * 2).alias("value"))
    assert exact_quantiles(table, (0, 0.5, 1), most=10).first().q == [0, 1000, 2000]


def test_bars(spark, data_root):
    folder = f"{data_root}/odd"
    assert bar_jobs.long_forward_fill(spark, folder).drop("pos").exceptAll(bar_jobs.forward_fill(spark, folder)).isEmpty()
    got = {r.ticker: r.q1 for r in bar_jobs.large_iqr_fences(spark, folder).collect()}
    assert got == pytest.approx({r.ticker: r.q1 for r in bar_jobs.iqr_fences(spark, folder).collect()})
