"""Archives, article extraction and neighbour search on small rows."""

from __future__ import annotations

import hashlib
import io
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidepool.llm import extraction, markup, neighbours, warc


def test_archive_round_trip(spark, tmp_path):
    long = "<p>\r\n\r\nWARC/1.1\r\n\r\n" + "é" * 100
    pages = [(3, "http://a/1", long), (1, "http://a/2", long), (2, None, long), (4, "u\r\nX: y", "short"), (5, "u", "short"),
             (6, "u", None), (7, "u", ""), (8, "u", "x" * 100), (9, "u", "x" * 99), (10, "u", "x" * 99)]
    rows = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, payload string")
    warc.write_archive(rows, f"{tmp_path}/archive")
    got = {r["page_id"]: r for r in warc.archived_pages(spark, f"{tmp_path}/archive").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        payload = (html or "").encode()
        r = got[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = page_id in (2, 3)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 1) if revisit else ("response", None))
    empty = f"{tmp_path}/empty"
    warc.write_archive(rows.where("page_id < 0"), empty)
    assert warc.archived_pages(spark, empty).count() == 0


def test_archive_is_read_in_small_steps(spark, tmp_path):
    pages = {k: "é" * (k % 300) for k in range(2 * warc.BATCH_RECORDS + 9)}
    rows = spark.createDataFrame([(k, "u", html if k < 300 else f"{k} {html}") for k, html in pages.items()], "page_id long, url string, html string")
    warc.write_archive(rows.coalesce(1), f"{tmp_path}/archive")
    file = next(tmp_path.glob("archive/part-*"))
    got = {r["page_id"]: r["payload"].decode() for r in warc.read_archive(spark, f"{tmp_path}/archive").collect()}
    assert got == {r["page_id"]: r["html"] for r in rows.collect()}
    cut = io.BytesIO(file.read_bytes()[:-5])
    with pytest.raises(ValueError, match="ends within record"):
        list(warc.parse_records(cut))


def test_archive_of_repeated_ids(spark, tmp_path):
    a, b, c = "a" * 200, "b" * 300, "c" * 400
    pages = [(1, a), (1, a), (1, c), (2, a), (2, b), (3, c)]
    rows = spark.createDataFrame([(k, "u", html) for k, html in pages], "page_id long, url string, html string")
    warc.write_archive(rows, f"{tmp_path}/archive")
    got = [(r["page_id"], r["payload_digest"], r["refers_to"]) for r in warc.archived_pages(spark, f"{tmp_path}/archive").collect()]
    original = {(2, a): 1, (3, c): 1}
    assert sorted(got, key=str) == sorted(((k, hashlib.sha256(h.encode()).hexdigest(), original.get((k, h))) for k, h in pages), key=str)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/">Home</a></li></ul></nav><div class="ad">Buy</div><article><h1>Title {0}</h1><p><b>One &amp; two.<br><p>Second
 {0} <i>line</i>.</p><form>Mail</form><section id="comments"><p>Nice</p></section></article><footer>&copy;</footer></body>"""


def test_article_of_marked_pages(spark):
    rows = [(k, f"http://site/{k}", PAGE.format(k % 2)) for k in range(6)] + [(8, None, None), (9, "x", ""), (10, "x", "a < b <!-- c")]
    got = {r["page_id"]: r["text"] for r in extraction.extract(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[k] == f"Title {k % 2}\nOne & two.\nSecond {k % 2} line." for k in range(6))
    assert (got[8], got[9], got[10]) == ("", "", "a < b")


def test_names_that_only_resemble_dropped_ones():
    body = "<h1 class='header'>Hills</h1><section id='related-work'><h2 id='social-effects'>Effects</h2><p>Text</p></section>"
    want = ["Hills", "Effects", "Text"]
    for around in ("div class='has-sidebar'", "div class='no-sidebar wide'", "div id='sidebar'", "form id='page'"):
        page = f"<body><nav>Home</nav><{around}><article>{body}<div class='wide ad'>Buy</div></article></{around.split()[0]}></body>"
        assert [b.text for b in markup.blocks(page)] == want
    teaser = "<div class='related'><article>More</article></div>"
    assert [b.text for b in markup.blocks(f"<main>{body}{teaser}</main>")] == want


@pytest.mark.parametrize(("page", "want"), [
    ("<ul><li class=ad>Buy<li>First<li>Second</ul>", ["First", "Second"]),
    ("<p class=notice>Note<div>Real text</div>", ["Real text"]),
    ("<p>See <img alt=Bob's src=a.png>here, it's <b title='a > b'>big</b>", ["See here, it's big"]),
    ("<div>One <svg class='i' />two <svg><text>x</text></svg>three <math><mi>x</mi></math></div><p>Four", ["One two three x", "Four"]),
    ("<dl><dt>A<dd class=advert>B<dt>C<dd>D</dl>", ["A", "C", "D"]),
    ("<table><tr><td>A<td class='ad'>B<tr><td>C</table>D", ["A", "C", "D"]),
    ("<head><title>T</title><p>Text</p>", ["Text"]),
    ("<div class='site-nav'>Home</div><div id=ad-slot>Buy</div><div class='commentList'>Nice</div><div class=has-sidebar>Text</div>", ["Text"]),
    ("<p>a < b <x-y>c</x-y> &lt;i&gt; <span class=promo>Buy</span>d</p", ["a < b c <i> d"]),
    ("<p>One</div>two</p><!-- > <p>no --><!--> three", ["One", "two", "three"]),
    ("<h2>Title<h3>Sub</h2>Text<textarea><p>form</textarea>", ["Title", "Sub", "Text"]),
])
def test_pages_are_read_as_browsers_do(page, want):
    assert [b.text for b in markup.blocks(page)] == want


def test_teaser_is_not_the_article():
    empty = np.zeros(0, np.int64)
    text = "<p>A long text about hills and all that grows there.</p>" * 2
    for page in (f"<div>{text}</div><article>More</article>", f"<article><h1>A</h1>{text}</article><p>Made by us</p>"):
        assert "long text" in extraction.article(page, "", empty)
        assert "More" not in extraction.article(page, "", empty) and "Made" not in extraction.article(page, "", empty)
    assert extraction.article(f"<main>{text}<article>More</article></main><p>Made by us</p>", "", empty).endswith("there.\nMore")


def plain_template(pages):
    """Texts of one site's template: compare whole occurrence vectors and orders of all pairs of tokens."""
    found = [[(t["key"], t["within"]) for t in extraction._tokens("s", p)] for p in dict.fromkeys(pages)]
    keys = {k: w for page in found for k, w in page}
    vectors = {k: tuple(sum(k == x for x, _ in page) for page in found) for k in keys}
    template = set()
    for key, within in keys.items():
        n = sum(v > 0 for v in vectors[key])
        if within is None or n < 2 or not any(vectors[w] == vectors[key] for w in (within if n >= extraction.LEAST_PAGES else within[:1])):
            continue
        group = {k for k in keys if vectors[k] == vectors[key]}
        orders = [[k for k, _ in page if k in group] for page in found]
        orders = {tuple(o[i:i + len(group)]) for o in orders for i in range(0, len(o), len(group))}
        if len(orders) == 1:
            template.add(key)
    return template


def test_template_against_whole_vectors(spark):
    r = random.Random(3)
    boxes = ["<div class='top'>All about hills</div>", "<ul><li>One<li>Two</ul>", "<div><p>Made by us</p><p>In the hills</p></div>"]
    sites, rows = {}, []
    for site in range(12):
        used = r.sample(boxes, 2)
        for k in range(r.randint(1, 6)):
            parts = [*used, f"<div><p>Own {k}</p><p>{r.choice('ab')}</p></div>", *(["<p>Seen</p>"] * r.randint(0, 2))]
            if site % 3 == 0:
                r.shuffle(parts)
            sites.setdefault(site, []).append(f"<body>{''.join(parts)}</body>")
            rows.append((len(rows), f"http://s{site}/", sites[site][-1]))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {}
    for x in extraction.template_texts(pages).collect():
        got.setdefault(x["site"], set()).add(x["key"])
    names = {site: {extraction._key(f"s{site}", b.path, b.text): extraction._key("s", b.path, b.text) for p in ps for b in markup.blocks(p)} for site, ps in sites.items()}
    want = {site: plain_template(ps) for site, ps in sites.items()}
    assert {site: {names[site][k] for k in got.get(f"s{site}", ())} for site in sites} == want
    assert sum(map(len, want.values())) > 10


def test_template_of_unmarked_pages(spark, monkeypatch):
    box = "<div class='top'>All about hills</div>"
    rows = [(k, "http://site/", f"<body>{box if k % 2 else ''}<div class='text'>Own text {k}</div><div>Made by us</div></body>") for k in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for limit in (extraction.BROADCAST_TEXTS, -1):
        monkeypatch.setattr(extraction, "BROADCAST_TEXTS", limit)
        assert {r["text"] for r in extraction.extract(spark, pages).collect()} == {f"Own text {k}" for k in range(6)}


def test_template_with_copies_and_shared_places(spark):
    foot = "<div><p>Made by us</p><p>All about hills</p></div>"
    rows = [(k, "http://a/", f"<body><div><p>Own {k}</p><p>Text {k}</p></div>{foot}</body>") for k in range(4)]
    copies = [(k, "http://b/", "<body><h1>Title</h1><div>Body</div></body>") for k in range(10, 14)]
    pages = spark.createDataFrame(rows + copies, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extraction.extract(spark, pages).collect()}
    assert got == {k: f"Own {k}\nText {k}" for k in range(4)} | {k: "Title\nBody" for k in range(10, 14)}


def test_neighbours_against_all_pairs(spark):
    r = np.random.default_rng(4)
    centres = r.normal(size=(20, 16))
    vectors = (centres[r.integers(0, 20, 3000)] + r.normal(scale=0.4, size=(3000, 16))).astype(np.float32)
    vectors[1000:1900] = vectors[1000]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(9000, None), (9100, [0.0] * 16), (9200, [float("nan")] * 16), (9300, [None] * 16), (9400, [1.0])]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got: dict[int, list] = {}
    for x in neighbours.nearest_neighbours(spark, given, F.col("vec_id") % 100 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append((x["vec_id"], x["score"]))
    exact, hits = vectors.astype(float), 0
    assert sorted(got) == list(range(0, 3000, 100))
    for q, found in got.items():
        far = np.sqrt(((exact - exact[q]) ** 2).sum(axis=1))
        best = [int(k) for k in np.lexsort((np.arange(3000), far)) if k != q][:10]
        assert len(found) == 10 and found == sorted(found, key=lambda f: (f[1], f[0]))
        assert np.allclose([s for _, s in found], far[[v for v, _ in found]], rtol=1e-12)
        hits += len(set(best) & {v for v, _ in found})
    assert hits >= 0.95 * 10 * len(got)
    assert neighbours.nearest_neighbours(spark, given.where("vec_id > 8999 and vec_id < 9400"), F.lit(True)).count() == 0


def test_lone_query_between_clusters(spark):
    r = np.random.default_rng(9)
    vectors = np.concatenate([r.normal(size=(600, 8)), 100 + r.normal(size=(400, 8)), np.full((1, 8), 50.0)])
    given = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(spark, given, F.col("vec_id").isin(0, 1000), index=neighbours.Index(list_size=100)).collect()
    assert sorted((x["query_id"], x["rank"]) for x in found) == [(q, k) for q in (0, 1000) for k in range(1, 11)]
    few = neighbours.nearest_neighbours(spark, given.where("vec_id > 996"), F.col("vec_id") == 1000, index=neighbours.Index(list_size=1))
    assert {x["vec_id"] for x in few.collect()} == {997, 998, 999}


def test_neighbours_of_each_length(spark):
    r = np.random.default_rng(6)
    vectors = {k: r.normal(size=8).tolist() for k in range(400)}
    vectors |= {k: r.normal(size=5).tolist() for k in range(400, 420)} | {500: [1.0] * 9, 600: [1.0, 2.0], 601: [1.0, 4.0]}
    given = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    index = neighbours.Index(sample=60, list_size=20)
    got: dict[int, list[int]] = {}
    for x in neighbours.nearest_neighbours(spark, given, F.col("vec_id") % 100 < 2, 3, index).orderBy("query_id", "rank").collect():
        got.setdefault(x["query_id"], []).append(x["vec_id"])
    for q in (0, 1, 100, 101, 200, 201, 300, 301, 400, 401, 600, 601):
        alike = [k for k, v in vectors.items() if k != q and len(v) == len(vectors[q])]
        assert got.pop(q) == sorted(alike, key=lambda k: np.linalg.norm(np.subtract(vectors[k], vectors[q])))[:3]
    assert not got
