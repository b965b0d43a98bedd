"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts: dict[int, str | None] | list[tuple[int, str | None]]):
    items = texts.items() if isinstance(texts, dict) else texts
    rows = [(i, t, None if i % 3 else "en", f"src{i % 2}", None if t is None else len(t)) for i, t in items]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


ODD = {900: None, 901: "", 902: " \t\n ", 903: "one", 904: "long " * 30_000, 905: "é ß 漢字", 906: "x" * 100_000}
