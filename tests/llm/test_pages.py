"""Operators on web pages; all pages and addresses are made up for the tests."""

from __future__ import annotations

import gzip
import zlib

import numpy as np
import pytest

from shopcast.llm.html_text import (decode, extract_main_text, features, labelled_layouts, main_texts, parse,
                                    text_model)
from shopcast.llm.reputation import URL_RULES, domain_suffix, host_reputations, judge_urls, registered_domain
from shopcast.llm.warc import build_derivatives, derive, digest, read_record

PAGE = """<html><head><title>No</title><script>if (a < b) {}</script></head><body><nav><a href="/">Menu</a></nav>
<div class="cookie notice">We use cookies.</div><article><h1>A &amp; B</h1><p><b>First  line
goes on.<br>More<p>Second &eacute;.</p></article><div class="comments"><p>I disagree with this.</p></div>
<footer>&copy; someone</footer></body></html>"""


def test_elements_of_unseen_layouts():
    wrong = total = 0
    for page, labels in labelled_layouts(60, seed=77):
        wrong += int((np.array(decode(page.parents, text_model().log_odds(features(page)))) != (labels > 0)).sum())
        total += len(labels)
    assert wrong / total < 0.03


def test_dropped_ancestors_drop_their_content():
    assert decode([-1, 0, 1, 0], np.array([1.0, -5.0, 2.0, 1.0])) == [True, False, False, True]


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x")],
                                  "page_id long, url string, html string, text string")
    rows = extract_main_text(pages).orderBy("page_id").collect()
    assert rows[0].text == "A & B\nFirst line goes on. More\nSecond é." and rows[0].n_chars == len(rows[0].text)
    assert [(r.text, r.n_chars) for r in rows[1:]] == [("", 0), ("", 0)]


LONG = "The harbour opened in 1912 and was enlarged twice, first for coal and later for grain and timber."
LATER = "After the war, trade moved to the larger docks down the river, and houses were built where cranes had stood."
LINKS = "<ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li><li><a href='/c'>Contact us</a></li></ul>"
FOOT = "<footer>Copyright by someone</footer>"
STORY = f"<h1>The old harbour</h1><p>{LONG}</p><p>It rained.</p><p>{LATER}</p>"


@pytest.mark.parametrize("body", [
    f"<header>A site</header>{STORY}{FOOT}",
    f"<div class='nav'>{LINKS}</div><div>{STORY}</div>{FOOT}",
    f"<nav>{LINKS}</nav><div class='x12 grid'>{STORY}</div><div class='sidebar'><p>{LATER}</p></div>{FOOT}",
    f"<table><tr><td class='menu'>{LINKS}</td><td>{STORY}</td></tr></table><div id='footer'>Copyright</div>",
    f"<div id='outer'><div id='header'>A site</div><div id='middle'><div>{STORY}</div></div>{FOOT}</div>",
    f"{STORY}<div class='comments'><p>{LONG}</p></div>{FOOT}",
], ids=["in the body", "plain element", "name that tells nothing", "table", "nested", "before comments"])
def test_main_text_without_an_article_element(body):
    [text] = main_texts([f"<html><head><title>x</title></head><body>{body}</body></html>"], text_model())
    assert text.split("\n") == ["The old harbour", LONG, "It rained.", LATER]


def test_no_pages_give_no_texts(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extract_main_text(pages).collect() == []
    assert judge_urls(pages, URL_RULES).collect() == []


def test_broken_markup_takes_time_in_proportion():
    for part in ("<a ", "<a \"", "<div>", "<!x ", "<p '\""):
        assert len(parse(part * 100_000).tags) <= 100_001
    page = parse("<p>one <b class='x' <i>two</i> three<p title=\"it's>")
    assert "".join(text for *_, text in page.texts) == "one two three"


def test_url_rules_and_odd_addresses(spark):
    urls = ["http://A.com/x?q", "https://example.com/en/1", "http://www.example.com/en/", "http://b.net/fr/#t", "http://notcom/",
            None, "no address", "http://b.net?x://y/", "http://example.com"]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)],
                                  "page_id long, url string, html string, host string")
    rows = {r.page_id: r for r in judge_urls(pages, URL_RULES).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(len(urls))] == [
        ("a.com", "/x", "com/"), ("example.com", "/en/1", "example.com/en/"),
        ("www.example.com", "/en/", "www.example.com/en/"), ("b.net", "/fr/", "net/fr/"), ("notcom", "/", None),
        ("", "", None), ("", "", None), ("b.net", "", None), ("example.com", "", None)]
    assert [rows[i].verdict for i in range(4)] == ["allow", "block", "allow", "block"]


def test_small_hosts_lean_on_their_domain(spark):
    rows = [("a.bad.org", 0)] * 60 + [("b.bad.org", 0)] * 60 + [("new.bad.org", 1)] + [("c.good.org", 1)] * 90 \
        + [("new.good.org", 0)] + [("idle.good.org", None)]
    found = {r.host: r for r in host_reputations(spark.createDataFrame(rows, "host string, good int")).collect()}
    assert found["a.bad.org"].upper < 0.5 < found["c.good.org"].good_rate
    assert found["new.bad.org"].good_rate < found["new.good.org"].good_rate
    assert found["idle.good.org"].n_pages == 0 and found["idle.good.org"].good_rate > 0.5


def test_domains_below_shared_suffixes(spark):
    hosts = {"a.shop.co.uk": "shop.co.uk", "shop.com.au:80": "shop.com.au:80", "x.y.com.br": "y.com.br",
             "a.b.example.com": "example.com", "co.uk": "co.uk", "localhost": "localhost",
             "10.0.0.1": "10.0.0.1", "192.168.0.1:80": "192.168.0.1:80", "[::1]": "[::1]"}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.domain for r in rows.withColumn("domain", registered_domain("host")).collect()} == hosts
    suffixes = {r.host: r.suffix for r in rows.withColumn("suffix", domain_suffix("host")).collect()}
    assert list(suffixes.values()) == ["co.uk", "com.au", "com.br", "com", "co.uk", "localhost", "ip", "ip", "ip"]


def test_hosts_are_judged_by_their_pages_and_not_by_their_names(spark):
    prose, spam = "plain words about the town " * 20, "play casino poker and win the jackpot " * 20
    hosts = {"casino-museum.org": (prose, None, "allow"), "quiet-town.net": (spam, None, "block"),
             "thin.example.com": ("too short", None, "block"), "labelled-bad.info": (prose, 0, "block"),
             "labelled-good.biz": (spam, 1, "allow")}
    rows = [(f"{host}/{i}", f"http://{host}/{i}", f"<p>{html}</p>", good)
            for host, (html, good, _) in hosts.items() for i in range(40)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string, good int")
    found = {(r.host, r.verdict) for r in judge_urls(pages, [], good="good").collect()}
    assert found == {(host, verdict) for host, (*_, verdict) in hosts.items()}


def test_encoded_bodies_are_decoded_for_the_text():
    page = PAGE.encode()
    raw = zlib.compressobj(wbits=-15)

    def chunked(data):
        parts = [data[i:i + 100] for i in range(0, len(data), 100)]
        return b"".join(b"%x\r\n%s\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"

    def text(headers, body):
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n" + headers + b"\r\n" + body
        row = derive("<urn:1>", None, None, block)[1]
        assert row[6] == digest(body)
        return read_record(row[7])[1]

    plain = text(b"", page)
    assert text(b"Transfer-Encoding: chunked\r\n", chunked(page)) == plain
    assert text(b"Content-Encoding: gzip\r\n", gzip.compress(page)) == plain
    assert text(b"Content-Encoding: deflate\r\n", zlib.compress(page)) == plain
    assert text(b"Content-Encoding: deflate\r\n", raw.compress(page) + raw.flush()) == plain
    assert text(b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", chunked(gzip.compress(page))) == plain
    assert text(b"Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", page) == plain


def test_derived_records_round_trip(spark):
    body = PAGE.encode()
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nX-Note: a: b\r\n\r\n" + body
    responses = spark.createDataFrame([("<urn:1>", "http://a/", "2024-01-01T00:00:00Z", block, 1), (None, None, None, None, 2)],
                                      "record_id string, target_uri string, warc_date string, block binary, extra int")
    rows = build_derivatives(responses).collect()
    assert len(rows) == 4 and len({r.record_id for r in rows}) == 4
    for row in (r for r in rows if r.refers_to == "<urn:1>"):
        fields, text = read_record(bytes(row.record))
        assert fields["WARC-Refers-To"] == "<urn:1>" and fields["WARC-Payload-Digest"] == digest(body)
        assert fields["WARC-Block-Digest"] == digest(text)
        expected = "http-header-x-note: a: b" if row.warc_type == "metadata" else "First line goes on."
        assert expected in text.decode().replace("\n", " ")
