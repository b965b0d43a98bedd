"""Percentiles from monthly summaries against the order values themselves."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import percentiles
from strata.plans.silver import silver_sales_from_tables
from strata.plans.warehouse import with_layers
from tests.compare import duck_rows
from tests.conftest import data_dir, duck_for

ORDERS_SQL = """
SELECT CAST(date_trunc('month', min(sls_order_dt)) AS DATE), CAST(sum(sls_sales) AS BIGINT) FROM silver_sales
WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num HAVING min(sls_order_dt) IS NOT NULL AND sum(sls_sales) IS NOT NULL
"""


def _months_before(month: dt.date, until: dt.date) -> int:
    return 12 * (until.year - month.year) + until.month - month.month


def _assert_close(row, values: list[int]) -> None:
    assert row.orders == len(values)
    assert row.p50 <= row.p90 <= row.p99
    for name, share in percentiles.SHARES.items():
        assert sum(v < row[name] for v in values) / len(values) <= share + 0.01
        assert sum(v <= row[name] for v in values) / len(values) >= share - 0.01


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_any_span_is_within_a_percentage_point(spark, folder):
    orders = duck_rows(duck_for(data_dir(folder)), with_layers(ORDERS_SQL))
    rows = percentiles.spend_percentiles_from_tables(spark, data_dir(folder)).collect()
    assert [r.order_month for r in rows] == sorted({m for m, _ in orders})
    for row in rows:
        _assert_close(row, [v for m, v in orders if 0 <= _months_before(m, row.order_month) < 12])
    summaries = percentiles.monthly_order_values(silver_sales_from_tables(spark, data_dir(folder)))
    span = percentiles.spend_between(summaries, "2017-03-01", "2023-07-01").collect()
    _assert_close(span[0], [v for m, v in orders if dt.date(2017, 3, 1) <= m <= dt.date(2023, 7, 1)])
    assert percentiles.spend_between(summaries, "1800-01-01", "1800-02-01").count() == 0
