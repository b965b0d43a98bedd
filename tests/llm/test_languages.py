"""Language of pages: accuracy on held-out pages, and what each kind of evidence adds."""

from __future__ import annotations

import random

from strata.llm import languages

SOUNDS = {"aa": ["ka", "ri", "mo", "tu", "sen"], "bb": ["schl", "och", "ein", "ung", "pf"], "cc": ["eau", "oi", "que", "ment", "le"]}


def words(r, language, n):
    return " ".join("".join(r.choices(SOUNDS[language], k=r.randint(1, 4))) for _ in range(n))


def tables(spark, pages):
    r = random.Random(12)
    docs = [(words(r, lang, 80), lang) for lang in SOUNDS for _ in range(20)] + [(None, "aa"), ("", None)]
    return spark.createDataFrame(pages, "page_id long, url string, html string"), spark.createDataFrame(docs, "text string, lang string")


def test_held_out_pages(spark):
    r = random.Random(13)
    pages, truth = [], {}
    for i in range(300):
        truth[i] = lang = r.choice(list(SOUNDS))
        declared = lang if r.random() < 0.8 else r.choice(list(SOUNDS))
        html = f'<html lang="{declared}"><script>var x="<p>";</script><p>{words(r, lang, r.randint(1, 30))}</p></html>'
        pages.append((i, f"https://{lang}{r.randrange(3)}.example.org/x", html))
    got = {x.page_id: x for x in languages.identify_languages(*tables(spark, pages)).collect()}
    assert sum(got[i].language == truth[i] for i in truth) >= 294
    assert all(0 < x.probability <= 1 for x in got.values())


def test_host_and_declaration_decide_without_text(spark):
    r = random.Random(14)
    pages = [(i, "http://one.example/", f'<html lang="bb">{words(r, "bb", 30)}') for i in range(20)]
    pages += [(i, "http://two.example/", f'<html lang="cc">{words(r, "cc", 30)}') for i in range(20, 40)]
    pages += [(50, "http://one.example/empty", None), (51, None, '<html lang="cc"></html>'), (52, None, None), (52, None, None)]
    frame, docs = tables(spark, pages)
    got = languages.identify_languages(frame.withColumn("host", languages.F.lit(1)), docs).collect()
    assert len(got) == 44
    by = {x.page_id: x.language for x in got}
    assert by[50] == "bb" and by[51] == "cc" and by[52] in SOUNDS


def test_empty_tables(spark):
    frame, docs = tables(spark, [(1, "http://a.example", "x")])
    assert languages.identify_languages(frame.limit(0), docs).count() == 0
    assert [x.language for x in languages.identify_languages(frame, docs.limit(0)).collect()] == [None]


def test_visible_text():
    assert languages.visible_text("a<style>x<b></style>c &amp; <p class='q'>d</p><script>no").split() == ["a", "c", "d"]
