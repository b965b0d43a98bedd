"""strata: a sales warehouse built on PySpark DataFrames.

Raw CRM and ERP feeds are loaded into a bronze layer, cleaned into silver,
modelled as a gold star schema (two dimensions and one fact) and analysed.
Every step is a DataFrame transformation made of built-in Spark expressions,
so Catalyst plans it and executors run it without Python in the hot path.

Packages:
    functions  Column expressions: cleansing rules, code maps, integer maths.
    operators  Reusable DataFrame operators: latest row per key, validity
               ranges, dense surrogate keys, skew-aware lookup joins,
               measures and top-N, data-quality primitives.
    sources    Table schemas, raw and CSV readers, the landed sales feed
               parser and the versioned table store.
    plans      The warehouse itself: silver, gold, exploration, analytics,
               data-quality checks and the layer loads.
    streaming  Incremental sales deliveries and streaming daily totals.
"""

AS_OF = "2025-01-01"
LOADED_AT = "2025-01-01 00:00:00"
