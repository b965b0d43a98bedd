"""Operators and column rules on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from strata.operators import joins
from strata.functions import (
    COUNTRY_CODES,
    CRM_GENDER_CODES,
    ERP_GENDER_CODES,
    conform_key,
    map_codes,
    month_diff,
    null_future_dates,
    parse_int_date,
    percent_text,
    repair_amount,
    repair_price,
    split_key,
)
from strata.operators import close_validity, dense_key, keep_latest, lookup_join
from strata.operators.joins import HotKeys
from strata.plans.analytics import cost_band
from strata.plans.gold import age_group, prefer_source, value_segment


def test_sales_repair_rules(spark):
    # (sales, quantity, price) -> (clean sales, clean price)
    cases = [
        ((100, 2, 50), (100, 50)),
        ((None, 2, 50), (100, 50)),
        ((-100, 2, 50), (100, 50)),
        ((0, 2, 50), (100, 50)),
        ((101, 2, None), (101, 50)),
        ((100, 2, -50), (100, 50)),
        ((90, 2, -50), (100, 45)),
        ((100, 2, 0), (0, 50)),
        ((None, 2, -50), (100, None)),
        ((-101, 2, None), (None, -50)),
        ((100, 0, None), (100, None)),
        ((100, None, 50), (100, 50)),
    ]
    df = spark.createDataFrame([c[0] for c in cases], "s int, q int, p int")
    s, q, p = F.col("s"), F.col("q"), F.col("p")
    got = [tuple(r) for r in df.select(repair_amount(s, q, p), repair_price(s, q, p)).collect()]
    assert got == [c[1] for c in cases]


def test_int_dates(spark):
    df = spark.createDataFrame([(20240229,), (0,), (5489,), (None,), (20230231,), (-1234567,)], "d int")
    got = [r[0] for r in df.select(parse_int_date(F.col("d"))).collect()]
    assert got == [dt.date(2024, 2, 29), None, None, None, None, None]


def test_code_maps_and_keys(spark):
    df = spark.createDataFrame([(" f",), ("Female",), (None,), (" male ",), ("",)], "g string")
    crm = [r[0] for r in df.select(map_codes(F.col("g"), CRM_GENDER_CODES)).collect()]
    erp = [r[0] for r in df.select(map_codes(F.col("g"), ERP_GENDER_CODES)).collect()]
    assert crm == ["Female", "n/a", "n/a", "n/a", "n/a"]
    assert erp == ["Female", "Female", "n/a", "Male", "n/a"]
    c = spark.createDataFrame([("USA",), (" ",), (None,), (" France ",), ("de ",), ("Österreich",)], "c string")
    got = [r[0] for r in c.select(map_codes(F.col("c"), COUNTRY_CODES, keep_unknown=True)).collect()]
    assert got == ["United States", "n/a", "n/a", "France", "Germany", "Österreich"]
    k = spark.createDataFrame([("AC-HE-HL-U509-R",), ("BI-MB-X ",), ("AB",), (None,)], "k string")
    cat, num = split_key(F.col("k"))
    assert [tuple(r) for r in k.select(cat, num).collect()] == [
        ("AC_HE", "HL-U509-R"), ("BI_MB", "X"), ("AB", ""), (None, None)
    ]
    ids = spark.createDataFrame([("NASAW01",), ("AWNAS01",), ("nasAW02 ",), ("AW-0-1",)], "c string")
    assert [r[0] for r in ids.select(conform_key(F.col("c"), strip_prefix="NAS")).collect()] == [
        "AW01", "AWNAS01", "AW02", "AW-0-1"
    ]
    assert [r[0] for r in ids.select(conform_key(F.col("c"), remove="-")).collect()][3] == "AW01"


def test_future_dates_and_months(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 2),), (dt.date(1910, 1, 1),)], "d date")
    got = [r[0] for r in df.select(null_future_dates(F.col("d"), "2025-01-01")).collect()]
    assert got == [dt.date(2025, 1, 1), None, dt.date(1910, 1, 1)]
    m = spark.createDataFrame([(dt.date(2020, 1, 31), dt.date(2021, 1, 1))], "a date, b date")
    assert m.select(month_diff(F.col("a"), F.col("b"))).first()[0] == 12


def test_bands_and_segments(spark):
    costs = spark.createDataFrame([(c,) for c in (99, 100, 500, 501, 1000, 1001, -5, None)], "c int")
    assert [r[0] for r in costs.select(cost_band(F.col("c"))).collect()] == [
        "Below 100", "100-500", "100-500", "500-1000", "500-1000", "Above 1000", "Below 100", "Above 1000"
    ]
    seg = spark.createDataFrame([(12, 5001), (12, 5000), (11, 9000), (None, 9000), (12, None)], "l int, s long")
    assert [r[0] for r in seg.select(value_segment(F.col("l"), F.col("s"))).collect()] == [
        "VIP", "Regular", "NEW", "NEW", "NEW"
    ]
    ages = spark.createDataFrame([(19,), (20,), (49,), (50,), (None,)], "a int")
    assert [r[0] for r in ages.select(age_group(F.col("a"))).collect()] == [
        "Under 20", "20-29", "40-49", "Above 50", "Above 50"
    ]
    g = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in g.select(prefer_source(F.col("a"), F.col("b"))).collect()] == ["Male", "Female", "n/a"]


def test_percent_text(spark):
    df = spark.createDataFrame([(3, 6), (2, 6), (1, 6), (1, 8), (None, 6), (0, 6), (-1, 3), (1, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent_text(F.col("a"), F.col("b"))).collect()]
    assert got == ["50%", "33.33%", "16.67%", "12.5%", "%", "0%", "-33.33%", "%"]


def test_keep_latest_and_validity(spark):
    rows = [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 2, 1), "b"), (1, None, "c"), (None, dt.date(2021, 1, 1), "d"),
            (2, dt.date(2020, 1, 1), "y"), (2, dt.date(2020, 1, 1), "x")]
    df = spark.createDataFrame(rows, "id long, d date, v string")
    got = sorted(tuple(r) for r in keep_latest(df, ["id"], [F.col("d").desc_nulls_last(), F.col("v")]).collect())
    assert got == [(1, dt.date(2020, 2, 1), "b"), (2, dt.date(2020, 1, 1), "x")]
    v = spark.createDataFrame(
        [("K", dt.datetime(2011, 7, 1), 1), ("K", dt.datetime(2012, 3, 1), 2), ("J", dt.datetime(2012, 3, 1), 3)],
        "k string, s timestamp_ntz, id int",
    )
    ends = {r[0]: r[1] for r in v.select("id", close_validity(["k"], F.col("s"), [F.col("id")])).collect()}
    assert ends == {1: dt.date(2012, 2, 29), 2: None, 3: None}


def test_dense_key_is_dense_under_any_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 97).alias("a"), (F.col("id") % 13).alias("b"), "id")
    want = [tuple(r) for r in base.orderBy("a", "b", "id").collect()]
    for parts in (1, 7, 32):
        keyed = dense_key(base.repartition(parts), [F.col("a"), F.col("b"), F.col("id")], "k")
        got = [tuple(r)[1:] for r in keyed.orderBy("k").collect()]
        keys = [r[0] for r in keyed.select("k").orderBy("k").collect()]
        assert keys == list(range(1, 5001))
        assert got == want


def test_lookup_join_shuffle_path_matches_broadcast(spark):
    # One hot key holds a third of the rows and NULL keys another large share.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).when(F.col("id") % 5 == 0, F.lit(None))
        .otherwise(F.concat(F.lit("k"), (F.col("id") % 50).cast("string"))).alias("key"),
        "id",
    )
    dim = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("k1", 3), ("k2", 4), (None, 5), ("zz", 6)], "dkey string, val int"
    )
    both = HotKeys(big, ["key", "id"], sample_fraction=0.5)
    parts = dict(map(tuple, both.of("key").collect()))
    assert parts["hot"] > 1 and None not in parts  # a third of the rows fills several of 8 partitions
    assert both.of("id").count() == 0
    for how in ("left", "inner"):
        small = sorted(map(tuple, lookup_join(big, dim, "key", "dkey", how).collect()), key=str)
        salted = sorted(
            map(tuple, lookup_join(big, dim, "key", "dkey", how, broadcast_max_rows=0, sample_fraction=1.0).collect()), key=str
        )
        assert small == salted
        plain = lookup_join(big, dim, "key", "dkey", how, broadcast_max_rows=0, keys_repeat=False)
        assert sorted(map(tuple, plain.collect()), key=str) == small
        assert len(small) > 0


def test_only_write_once_tables_have_remembered_counts(spark, small_dir):
    from strata.operators import sizes
    from strata.plans.warehouse import Warehouse
    from strata.sources.raw import read_table

    assert sizes._normal("file:///tmp/x") == sizes._normal("file:/tmp/x")
    w = Warehouse(spark, small_dir)
    assert sizes._write_once(w.dim_customers.select("customer_key", "customer_id"))
    assert not sizes._write_once(read_table(spark, small_dir, "crm_cust_info"))


def test_long_lists_count_towards_the_size_of_a_dimension(spark):
    dim = spark.range(10).selectExpr("id as k", "sequence(1, 1000) as numbers", "cast(null as array<bigint>) as none")
    assert 40_000 <= joins.estimated_bytes(dim, 10) <= 41_000


def test_joins_by_one_key_shuffle_the_large_side_once(spark):
    big = spark.range(100).selectExpr("if(id % 5 = 0, null, id % 7) as k", "id as n")
    a = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "ka long, va string")
    b = spark.createDataFrame([(1, "x"), (3, "y")], "kb long, vb string")
    joined = joins.lookup_joins(big, "k", [(a, "ka"), (b, "kb")], broadcast_max_rows=0, sample_fraction=1.0)
    plain = big.join(a, big["k"] == a["ka"], "left").join(b, big["k"] == b["kb"], "left")
    assert joined.columns == plain.columns
    assert sorted(map(repr, joined.collect())) == sorted(map(repr, plain.collect()))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = joins.lookup_joins(big, "k", [(a, "ka"), (b, "kb")], broadcast_max_rows=0, sample_fraction=1.0)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 3  # the large side and each dimension
