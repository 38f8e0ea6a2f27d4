"""Page texts, licence statements and secrets."""

from __future__ import annotations

import re

import pytest

from motorlake.llm import html_text, license_scan, secret_scan

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="no-sidebar"><header><h1>Site</h1></header><div id="menu">x</div>
<div class="story"><h2>A &amp; B&nbsp;c</h2><p>One<br>two <b>bold<p>three <span class="share">tweet</span> end</div>
<div id="comments"><p>I agree</p></div><form><p>mail</p></form><aside>side</aside></body></html>"""


def test_page_without_article():
    assert [text for _, _, text in html_text.read_page(PAGE)[0]] == ["A & B c", "One two bold", "three end"]


def test_site_words_inside_an_article():
    page = """<article class="post tag-social"><h2 id="search-and-replace">Search</h2><section id="social-effects"><p>Effects</p></section>
    <pre><code class="hljs">x = 1 <span class="hljs-comment"># one</span></code></pre><div class="share-buttons">Tweet</div><div id="comments">Nice</div></article>"""
    assert [text for _, _, text in html_text.read_page(page)[0]] == ["Search", "Effects", "x = 1 # one"]
    assert [text for _, _, text in html_text.read_page("<div><h2 id='related-work'>Related</h2><p>Work</p></div>")[0]] == ["Related", "Work"]


def test_site_regions_are_removed(spark):
    pages = [(i, f"https://site.example/{i}", f"<div class='box'>Read our story of 1950</div><div class='text'><p>Page {i} tells {i * i}</p></div>") for i in range(20)]
    odd = [(90, None, None), (91, "not a url", ""), (92, "https://other.example/", "<article><p>x</p></arti"), (93, None, "<p>" + "long " * 100_000)]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame([*pages, *odd], "page_id long, url string, html string")).collect()}
    assert [found[i].text for i in range(20)] == [f"Page {i} tells {i * i}" for i in range(20)]
    assert [found[i].text for i in (90, 91, 92)] == ["", "", "x"] and found[93].n_chars == 499_999


def test_text_beside_an_article_card_stays(spark):
    html = "<main><h1>Title {0}</h1><div class='body'><p>Body {0}</p></div><article class='card'><p>Read this next</p></article></main>"
    pages = [(i, "https://cards.example/", html.format(i)) for i in range(12)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Title {i}\nBody {i}" for i in range(12)}


def test_copies_of_a_page_keep_their_text(spark):
    pages = [(i, "https://same.example/", "<div><p>Equal</p></div>") for i in range(6)]
    pages += [(100 + i, None, f"<div><p>Text {max(i, 80)}</p></div>") for i in range(100)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: "Equal" if i < 100 else f"Text {max(i - 100, 80)}" for i, _, _ in pages}


@pytest.mark.parametrize("outer", ["article", "div"])
def test_names_of_site_parts_and_of_subjects(outer):
    gone = ["cookie-consent", "notice", "alert", "post-comments", "ad-unit", "newsletterSignup", "related_posts"]
    kept = ["alert-levels", "hidden-gems", "banner-history", "content-sidebar-wrap", "no-sidebar", "entry-header"]
    page = f"<{outer}>" + "".join(f"<div class='{n}'><p>{n}</p></div>" for n in gone + kept) + f"<div id='hidden-gems'>by id</div></{outer}>"
    assert [text for _, _, text in html_text.read_page(page)[0]] == [*kept, "by id"]


def test_a_line_that_every_article_repeats(spark):
    html = "<article><h1>Title {0}</h1><h2>Summary</h2><p>Text {0}</p><p>Follow us on our channel</p></article>"
    near = "<article><p>Long story</p><p>of many parts</p><p>that ends</p><p>in year {0}</p></article>"
    pages = [(i, "https://lines.example/", html.format(i)) for i in range(9)] + [(100 + i, "https://near.example/", near.format(i)) for i in range(40)]
    rows = spark.createDataFrame([(*p, "x", 1) for p in pages] + [(0, *pages[0][1:], "x", 1)], "page_id long, url string, html string, host string, n int")
    found = html_text.extract_text(rows).collect()
    want = {i: f"Title {i}\nSummary\nText {i}" if i < 100 else f"Long story\nof many parts\nthat ends\nin year {i - 100}" for i, _, _ in pages}
    assert {r.page_id: r.text for r in found} == want and len(found) == 50
    assert html_text.extract_text(rows.limit(0)).isEmpty()


def test_three_pages_are_enough_to_know_a_repeated_region(spark):
    pages = [(i, "https://few.example/", f"<div class='box'>Read our story of 1950</div><div class='text'><p>Page {i}</p></div>") for i in range(3)]
    found = html_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Page {i}" for i in range(3)}


def test_no_passage_without_a_marker_word_can_be_confirmed():
    markers = license_scan.marker_words()
    for line in (line for family, lines in license_scan.STATEMENTS.items() if family != license_scan.UNKNOWN for line in lines.splitlines()):
        words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", line.lower())
        pairs = set(zip(words, words[1:]))
        assert sum(not any(word in pair for word in markers) for pair in pairs) < license_scan.OVERLAP * len(pairs), line


@pytest.fixture(scope="module")
def licences(spark):
    return license_scan.train(spark)


def test_licence_statements(spark, licences):
    rows = [(1, "I lost my driving license in the public park.\nReleased under the MIT\nlicense."), (2, None), (3, ""), (4, "The artist was licensed under an old law."),
            (5, "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files"),
            (6, "Bla. " * 50_000 + "Licensed under the Apache License, Version 2.0.")]
    found = license_scan.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "MIT"), (5, "MIT"), (6, "Apache")}


BSD_NOTICE = """/*
 * Copyright (c) 2020, Example Authors
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are
 * met:
 */
int main() { return 0; }"""


def test_reserved_rights_and_commented_notices(spark, licences):
    rows = [(1, "A story.\nAll rights reserved."), (2, "Copyright 2021 Example Press. All Rights Reserved"), (3, BSD_NOTICE),
            (4, "# This file is released\n# under the\n# MIT license.\nimport os"), (5, "All seats are reserved.\nYour rights as a guest reserved a smile.")]
    found = license_scan.find_licences(spark.createDataFrame(rows, "doc_id long, text string"), licences).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(1, "all rights reserved"), (2, "all rights reserved"), (3, "all rights reserved"), (3, "BSD"), (4, "MIT")}


def test_every_statement_is_found(spark, licences):
    known = [(i, line, family) for i, (family, line) in enumerate((f, x) for f, lines in license_scan.STATEMENTS.items() for x in lines.splitlines())]
    found = license_scan.find_licences(spark.createDataFrame(known, "doc_id long, text string, family string"), licences).collect()
    assert {(r.doc_id, r.licence) for r in found} == {(i, family) for i, _, family in known if family != license_scan.UNKNOWN}


def test_secrets(spark):
    model = secret_scan.train(secret_scan.labelled_findings(spark, 3000))
    fresh = secret_scan.labelled_findings(spark, 1000, seed=9).selectExpr("concat(before, candidate) as text", "is_secret", "path").collect()
    docs = spark.createDataFrame([(i, r.text, r.path) for i, r in enumerate(fresh)] + [(5000, None, None), (5001, "", None)], "doc_id long, text string, path string")
    found = {r.doc_id for r in secret_scan.find_secrets(docs, model, path="path").collect()}
    right = sum((i in found) == bool(r.is_secret) for i, r in enumerate(fresh))
    assert right > 970 and not found & {5000, 5001}


def test_assigned_values_of_any_form(spark):
    # The credentials are made up for this test.
    secrets = ['password = "S3cr&t!pass#2024"', "pwd: 'tulip42!'", '{"secret": "correct horse battery staple"}', "DB_PASSWORD=Qz7!m&Kp", 'passphrase = "lanternmeadowcastle"']
    plain = ["password = None", 'token = os.environ["TOKEN"]', 'password: "your password here"', "The secret: the cake was sold", "password = getpass.getpass()"]
    docs = spark.createDataFrame(list(enumerate(secrets + plain)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_findings(spark))).collect()
    assert {r.doc_id: r.secret for r in found} == {0: "S3cr&t!pass#2024", 1: "tulip42!", 2: "correct horse battery staple", 3: "Qz7!m&Kp", 4: "lanternmeadowcastle"}
