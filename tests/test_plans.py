"""Plan shape: every query stays on built-in JVM expressions, and global
windows only ever see aggregated or top-N rows."""

from __future__ import annotations

import inspect

import pytest

from strata.plans import analytics, explore, quality, silver
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rank_window_sees_only_top_rows(spark, small_dir):
    plan = _plan(explore.ranked_products_from_tables(spark, small_dir))
    assert "TakeOrderedAndProject" in plan or "WindowGroupLimit" in plan


def test_latest_row_is_limited_before_the_shuffle(spark, small_dir):
    plan = _plan(silver.silver_customers_from_tables(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(analytics.monthly_sales_from_tables(spark, small_dir))
    scans = [line for line in plan.splitlines() if "crm_sales_details" in line and "ReadSchema" in line]
    assert scans and all("sls_ship_dt" not in s and "sls_ord_num" not in s for s in scans)


def test_questions_about_a_dimension_alone_write_nothing(spark, small_dir, monkeypatch):
    from strata.operators import keys
    from strata.plans import analytics, explore

    monkeypatch.setattr(keys, "new_run_dir", None)  # numbering a dimension would call it
    assert explore.customers_by_country_from_tables(spark, small_dir).count() > 0
    assert analytics.cost_segments_from_tables(spark, small_dir).count() > 0


def test_covered_keys_are_computed_once(spark, small_dir):
    """The sold products come from a stored table, so the fact isn't computed again to find the unsold ones."""
    plan = _plan(quality.unsold_products_from_tables(spark, small_dir))
    assert "ReadSchema: struct<_cover_key:bigint>" in plan and "sls_prd_key" not in plan
