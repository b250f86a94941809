"""Operations on web pages, on pages made up for the test."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from payrecon.llm import html_text, url_filter, warc
from payrecon.llm.url_filter import Rule

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a = "<p>no</p>";</script></head><body>
<div class="cookie-notice">We use cookies, really.</div><nav><ul><li><a href="/a">Home</a><li>News</ul></nav>
<div class="content"><h1>A  headline</h1><p>First &amp; <b>bold</b>er text, long enough to count; it has marks.<p>Short.
<aside>Read this, too.</aside><p>Second<br>part, with <i>more</i> text and more, of course.</p></div>
<form><label>Name</label></form><div id="comments"><p>I disagree, strongly, with all of this text!</p></div>
<!-- <p>hidden</p> --><footer>&copy; me</footer></body></html>"""
TEXT = "A headline First & bolder text, long enough to count; it has marks. Short. Second part, with more text and more, of course."


def test_main_text():
    assert html_text.main_text(PAGE) == TEXT
    for empty in (None, "", "<", "<p>", "<script>a", "<nav>menu</nav>", "<!-- x"):
        assert html_text.main_text(empty) == "" or empty == "<"
    assert html_text.main_text("plain a < b text") == "plain a < b text"
    assert html_text.main_text("<article><p>" + "word, " * 200_000 + "</article>").endswith("word,")


def test_short_blocks_beside_long_ones_stay():
    long, items = "<p>" + "word, " * 8 + "x" * 452 + "</p>", "".join(f"<li>item number {k:07}" for k in range(40))
    for tag in ("article", "div"):
        page = f"<body><div class='top'>{'<p>Home</p>' * 12}</div><{tag}>{long}<ul>{items}</ul>{long}<table><tr><td>1<td>2</table></{tag}></body>"
        found = html_text.main_text(page)
        assert found.count("item number") == 40 and found.endswith(" 1 2") and "Home" not in found


def test_titles_and_captions_stay():
    text = '<h2 id="related-work">Related</h2><section id="social-policy"><p>Policy.</p></section><figure><figcaption>Caption</figcaption></figure>'
    other = '<div class="related-posts">More</div><div id="comments">No!</div><div class="share-buttons">Share</div>'
    assert html_text.main_text(f"<article>{text}<p class='social-policy'>End.</p>{other}</article>") == "Related Policy. Caption End."
    assert html_text.main_text(f"<div class='text'>{text}{other}</div>") == "Related Policy. Caption"


STORY = "<p>" + "The story goes on, and on, with many words. " * 6 + "</p>"


@pytest.mark.parametrize("story", ["article", "main", "div", 'div class="story"', 'article class="post comments-open"'])
def test_comments_are_left_out_of_every_element(story):
    """The comments are made up, and longer than many real ones."""
    said = "<p>I read all of this, and I disagree; so does my neighbour, by the way!</p>"
    want = " ".join((STORY * 3).replace("<p>", "").replace("</p>", " ").split())
    end = story.split()[0]
    for tag in ('article class="comment-body"', 'div class="comment-thread"', 'section id="comments"', 'ol class="commentlist"'):
        comments = f"<{tag}>{said * 4}</{tag.split()[0]}>"
        assert html_text.main_text(f"<body><{story}>{STORY * 3}</{end}>{comments}</body>") == want
        assert html_text.main_text(f"<body><{story}>{STORY * 3}{comments}</{end}></body>") == want
    assert html_text.main_text(f'<article>{STORY}<h2 id="comment-on-the-law">Law</h2></article>').endswith("Law")


def test_every_page_keeps_its_row(spark):
    pages = [(1, "a", PAGE), (1, "a", PAGE), (2, None, None), (None, "b", ""), (3, "c", "<p>é 中</p>")]
    df = spark.createDataFrame([(*p, "other", 5) for p in pages], "page_id long, url string, html string, text string, n_chars int")
    found = sorted(map(tuple, html_text.extract_pages(df).collect()), key=repr)
    assert found == sorted([(1, "a", TEXT, len(TEXT))] * 2 + [(2, None, "", 0), (None, "b", "", 0), (3, "c", "é 中", 3)], key=repr)
    assert html_text.extract_pages(df.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch):
    long = "<p>é</p>\r\n\r\nWARC/1.1\r\n" * 30
    pages = [(3, "http://a/ b\n", long), (1, None, long), (2, "http://c", "short"), (4, "http://d", "short"), (5, "http://e", None), (6, "http://f", long + "!"), (None, "http://g", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(df, f"{scratch}/streams")
    index = warc.normalise(spark, f"{scratch}/streams", f"{scratch}/records")
    for r in index.collect():  # every record can be read alone
        with open(r["archive"], "rb") as f:
            f.seek(r["offset"])
            assert gzip.decompress(f.read(r["length"])).startswith(b"WARC/1.1\r\n")
    found = {r["record_id"]: r for r in warc.read_records(index, keep_payload=True).collect()}
    assert len(found) == len(pages)
    for i, _, html in pages:
        r, body = found[f"<urn:page:{'' if i is None else i}>"], (html or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", "<urn:page:1>") if i in (3, None) else ("response", None))
        assert r["payload"] == (None if i in (3, None) else body)


def test_no_pages_no_records(spark, scratch):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/streams")
    assert warc.read_records(warc.normalise(spark, f"{scratch}/streams", f"{scratch}/records")).count() == 0


def test_url_verdicts(spark):
    rules = [Rule("allow", "com"), Rule("block", "x.com", "/en/"), Rule("allow", "www.x.com", "/en/")]
    bad = [(k, f"http://bad.org/shop/{k}", 1) for k in range(100, 140)] + [(k, f"http://bad.org/blog/{k}", 0) for k in range(200, 240)]
    cases = {
        1: ("HTTP://WWW.X.com/en/1?q", "www.x.com", "/en/1", "www.x.com/en/", "allow"), 2: ("http://a.x.com/en/", "a.x.com", "/en/", "x.com/en/", "block"),
        3: ("http://x.com?/en/", "x.com", "", None, "allow"), 4: ("http://yx.com/en/#a", "yx.com", "/en/", "com/", "allow"), 5: ("x.com/en/", "", "", None, "allow"),
        6: (None, "", "", None, "allow"), 7: ("a://b://c/d", "b:", "//c/d", None, "allow"), 8: ("http://bad.org/shop/999", "bad.org", "/shop/999", None, "block"),
        9: ("http://bad.org/blog/999", "bad.org", "/blog/999", None, "allow"),
    }
    pages = spark.createDataFrame([*bad, *((k, v[0], None) for k, v in cases.items())], "page_id long, url string, bad int")
    found = {r["page_id"]: tuple(r)[1:5] for r in url_filter.filter_urls(pages, rules, F.col("bad")).collect()}
    assert len(found) == len(bad) + len(cases)
    assert {k: found[k] for k in cases} == {k: v[1:] for k, v in cases.items()}
    assert url_filter.filter_urls(pages.limit(0), rules).count() == 0


def test_deep_paths_are_told_apart_and_alike_branches_judged_together(spark):
    """The labels are made up: spam is bad at any depth; no branch of the blog has enough labels of its own."""
    bad = [(k, f"http://a.org/a/b/c/d/e/f/{'spam' if k % 2 else 'good'}/{k}", k % 2) for k in range(200)]
    bad += [(1000 + 10 * b + k, f"http://b.org/blog/{'abcdefghijklmnop'[b]}/{k}", 1) for b in range(16) for k in range(2)]
    bad += [(2000 + k, f"http://b.org/news/x/{k}", 0) for k in range(60)]
    cases = {9001: "http://a.org/a/b/c/d/e/f/spam/999", 9002: "http://a.org/a/b/c/d/e/f/good/999", 9003: "http://b.org/blog/a/999", 9004: "http://b.org/news/x/999"}
    pages = spark.createDataFrame([*bad, *((k, url, None) for k, url in cases.items())], "page_id long, url string, bad int")
    found = {r["page_id"]: r["verdict"] for r in url_filter.filter_urls(pages, [], F.col("bad")).collect()}
    assert [found[k] for k in cases] == ["block", "allow", "block", "allow"]
