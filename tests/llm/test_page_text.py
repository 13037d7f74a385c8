"""Pages lose what their site's pages share, and versions of one text keep it."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pytest

from lakemart.llm import page_text
from lakemart.llm.page_text import extract_text, parse, shared_lines

PAGES = "page_id long, url string, html string"


@pytest.mark.parametrize("page, text", [
    ("<nav>menu</nav><article><h1>A &amp; B</h1><p><b>one<br>\n two<p>three</article><footer>f</footer>", "A & B\none two\nthree"),
    ("<body><header>top</header><div class='side ad'>x<div>y</div></div><p>text</p><script>'</p>'</script>", "text"),
    ("<article>a<section id=comments><p>c</p></section><form>f</form><aside>s</aside>b</article>", "a\nb"),
    ("<article><p>1 < 2 <!-- <p> --> &lt;b&gt;</article>", "1 < 2 <b>"),
    ("<article><div hidden>no</div><p>a<span class=share>no</span>b</p></article>", "ab"),
    ("no markup", "no markup"), ("", ""), ("<nav>never closed <p>x", ""), ("<a " + '"' * 3001, '<a ' + '"' * 3001)])
def test_blocks_of_a_page(page, text):
    assert "\n".join(parse(page)[0]) == text


def test_shared_lines_are_a_longest_common_subsequence(monkeypatch):
    draw = random.Random(1)
    for few in (0, 8) * 200:
        monkeypatch.setattr(page_text, "FEW_PLACES", few)
        a, b = (draw.choices("abcd", k=draw.randint(0, 12)) for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        found = [a[k] for k in sorted(shared_lines(a, b))]
        rest = iter(b)
        assert len(found) == table[-1][-1] and all(x in rest for x in found)


def test_many_repeated_lines_take_seconds():
    start = time.perf_counter()
    assert len(shared_lines(["same", "x"] * 25_000, ["same"] * 50_000)) == 25_000
    assert time.perf_counter() - start < 20


def test_template_lines_go_and_own_lines_stay(spark):
    page = lambda own: f"<div>Site name</div><p>{own}</p><div>All rights reserved</div>"
    rows = [(k, f"http://a.example/x/{k}", page(f"Text {k}")) for k in range(5)]
    rows += [(10, "http://b.example/x/1", page("alone")), (11, None, page("no address")), (None, "odd", None)]
    rows += [(k, f"http://c.example/{k}", "<article>same</article>") for k in (20, 21)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {**{k: f"Text {k}" for k in range(5)}, 10: "Site name\nalone\nAll rights reserved", 20: "same", 21: "same",
                     11: "Site name\nno address\nAll rights reserved", None: ""}


def test_an_article_keeps_what_other_pages_have_too(spark):
    page = lambda own: f"<p>Site</p><article><p>The same first sentence.<p>{own}<p>The same last sentence.</article><p>Imprint</p>"
    rows = [(k, f"http://a.example/{k}", page(f"Text {k}")) for k in range(4)]
    found = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in found} == {k: f"The same first sentence.\nText {k}\nThe same last sentence." for k in range(4)}


def test_pages_with_an_article_are_compared_too(spark):
    """A page's own headline above its article stays, what the site puts there goes."""
    page = lambda own: f"<p>Site</p><h1>Headline {own}</h1><article><p>Same sentence.<p>{own}</article><p>Imprint</p>"
    rows = [(k, f"http://a.example/{k}", page(f"Text {k}")) for k in range(4)] + [(9, None, page("no address"))]
    found = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Headline Text {k}\nSame sentence.\nText {k}" for k in range(4)} | {9: "Same sentence.\nno address"}


@pytest.mark.parametrize("section", [4, 7, 100])
def test_pages_are_compared_within_the_whole_site(spark, monkeypatch, section):
    """However the site is cut: alone in a folder, between equal pages, or in two versions."""
    monkeypatch.setattr(page_text, "SECTION_PAGES", section)
    page = lambda own: f"<div>Read more</div><p>{own}</p><div>All rights reserved</div>"
    texts = {k: f"Text {k} of a page" for k in range(12)} | {k: "the same text" for k in range(4, 8)}
    rows = [(k, f"http://a.example/{k:02}/", page(text)) for k, text in texts.items()]
    prose = "\n".join(f"A long sentence, number {k}, that both versions have." for k in range(9))
    version = lambda k: "<p>" + prose.replace("\n", "<p>") + f"<p>Version {k}"
    rows += [(20 + k, f"http://b.example/{k}", version(k) if k in (2, 3) else f"<p>Other text {k}") for k in range(6)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == texts | {20 + k: f"{prose}\nVersion {k}" if k in (2, 3) else f"Other text {k}" for k in range(6)}


@pytest.mark.parametrize("section", [4, 100])
def test_random_sites_match_a_plain_version(spark, monkeypatch, section):
    monkeypatch.setattr(page_text, "SECTION_PAGES", section)
    draw = random.Random(3)
    rows = [(k, f"http://{draw.choice('ab')}.example/{draw.choice(['x/', 'y/', ''])}{draw.randrange(40):02}",
             "".join(f"<p>{draw.choice('abcdefgh')}" for _ in range(draw.randint(1, 6)))) for k in range(80)]
    sites = {}
    for _, url, page in rows:
        host, path = url[7:16], url[16:]
        text = page[3:].replace("<p>", "\n")
        sites.setdefault(host, {})[text] = min(path, sites.get(host, {}).get(text, "~"))
    expected = {}
    for host, texts in sites.items():
        order = sorted(texts, key=lambda text: (texts[text], hashlib.sha256(text.encode()).hexdigest()))
        for at, text in enumerate(order):
            near = [order[at + step] for step in (-1, 1, -2, 2) if 0 <= at + step < len(order)]
            best = max(near, key=lambda other: len(os.path.commonprefix([texts[text], texts[other]])))
            expected[host, text] = page_text.main_text(text.split("\n"), best.split("\n"), [o.split("\n") for o in near if o != best])
    found = extract_text(spark.createDataFrame(rows, PAGES)).collect()
    assert {r.page_id: r.text for r in found} == {k: expected[url[7:16], page[3:].replace("<p>", "\n")] for k, url, page in rows}


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], PAGES)).collect() == []
