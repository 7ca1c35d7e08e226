"""URL rules, WARC round trips and vector search, each against a plain version."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.llm import vector_search, warc
from dialtone.llm.url_filter import judge_urls, split_url

RULES = [("allow", "org", "/"), ("block", "example.org", "/a/"), ("allow", "example.org", "/a/b"), ("block", "com", ""),
         ("allow", "www.site.com", "/x/y/z"), ("block", "site.com", "/x")]


def plain_verdict(host, path, rules):
    fits = [(len(h.split(".")), len(p), h + p, v) for v, h, p in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[2:] if host and fits else (None, "allow")


def test_longest_rule_decides(spark):
    rng = random.Random(1)
    hosts = ["org", "example.org", "a.example.org", "badexample.org", "Site.COM", "www.site.com", "m.www.site.com", "net", "org."]
    paths = ["", "/", "/a", "/a/", "/a/b", "/a/bc/d", "/x/y/z1", "/x/y/", "/xx", "//a/"]
    urls = [rng.choice(["http", "https"]) + "://" + h + p + t for h in hosts for p in paths for t in ("", "?q=/a/", "#://x")]
    urls += [None, "", "no scheme/path", "://", "http://", "x://A.org?y", "http:///a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("host", F.lit(1))
    for r in judge_urls(pages, RULES).collect():
        host, path = split_url(urls[r["page_id"]])
        assert (r["host"], r["path"]) == (host, path)
        assert (r["rule"], r["verdict"]) == plain_verdict(host, path, RULES), urls[r["page_id"]]
    assert split_url("HTTP://A.Org:80/P?x") == ("a.org:80", "/P")
    assert judge_urls(pages.limit(0), RULES).count() == 0


@pytest.mark.parametrize("range_bytes", [1 << 20, 700, 37])
def test_archives_give_back_every_page_once(spark, range_bytes):
    rng = random.Random(2)
    same = "copy " * 400
    html = {i: "".join(rng.choices("<p>é\x1f\x8b\x08 ab", k=rng.randrange(3000))) for i in range(40)}
    html |= {100: same, 101: same, 205: same, 300: None, 301: "", 302: "short", 303: "short", 304: "long " * 60_000}
    rows = [(k, None if k == 1 else f"http://h/{k}\r\nX: y", v) for k, v in html.items()]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit("kept"))
    files = warc.write_archives(warc.mark_revisits(pages.repartition(3)), warc.new_folder(spark, "warc"))
    found = warc.read_archives(spark, files, range_bytes).collect()
    assert sorted(r["page_id"] for r in found) == sorted(html)
    for r in found:
        payload = (html[r["page_id"]] or "").encode()
        revisit = r["page_id"] in (100, 101)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 205) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else payload)
        assert r["url"] == (None if r["page_id"] == 1 else f"http://h/{r['page_id']}%0D%0AX: y")


def test_pages_without_an_id_revisit_equal_payloads(spark):
    same = "copy " * 400
    rows = [(None, "u", same), (4, "u", same), (4, "u", same), (None, "u", "x" * 2000), (None, "u", "x" * 2000)]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"))
    kinds = sorted((r["payload_bytes"], r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found.collect())
    assert kinds == [(2000, 0, "response", 0)] * 2 + [(2000, 0, "revisit", 4)] + [(2000, 4, "response", 0)] * 2


def test_no_pages(spark):
    assert warc.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: v for i, v in enumerate((rng.integers(-3, 4, (600, 40)) / 8).tolist())}  # few values, so many ties
    vectors[7], vectors[8] = vectors[9], vectors[9]
    odd = {1000: None, 1001: [1.0, None], 1002: [float("nan")], 1003: [float("inf")] * 40, 1004: [2.5] * 3, 1050: [1.0] * 40}
    table = spark.createDataFrame([*vectors.items(), *odd.items()], "vec_id long, embedding array<double>")
    table = table.withColumn("score", F.lit(0))
    usable = vectors | {1004: [2.5] * 3 + [0.0] * 37, 1050: odd[1050]}
    ids = np.array(sorted(usable))
    whole = np.floor(256 * np.array([usable[i] for i in ids])).astype(int)
    expected = set()
    for i in ids[ids % 50 == 0]:
        scores = whole @ whole[ids == i][0]
        best = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:5]
        expected |= {(int(i), rank, int(ids[j]), int(scores[j])) for rank, j in enumerate(best, 1)}
    found = vector_search.search_vectors(table, table.where("vec_id % 50 = 0"), 5)
    assert {tuple(r) for r in found.collect()} == expected


def test_queries_that_exceed_one_broadcast_get_the_same_matches(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 20)
    monkeypatch.setattr(vector_search, "CANDIDATES_AT_ONCE", 64)
    rng = np.random.default_rng(4)
    whole = rng.integers(-3, 4, (500, 24))
    table = spark.createDataFrame(list(enumerate((whole / 256).tolist())), "vec_id long, embedding array<double>")
    queries = table.where("vec_id % 5 = 0")
    found = vector_search.search_vectors(table, queries, 3, broadcast_bytes=12_000)  # about two blocks at a time
    scores, ids = whole @ whole.T, np.arange(500)
    expected = {(q, rank, int(j), int(scores[q, j])) for q in range(0, 500, 5)
                for rank, j in enumerate([j for j in np.lexsort((ids, -scores[q])) if j != q][:3], 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert "vector-matches" in found.inputFiles()[0]


def test_rounds_take_every_block_once():
    assert vector_search._rounds([(1, 5), (2, 5), (3, 1), (4, 30), (5, 2)], 10) == [[1, 2], [3], [4], [5]]
    assert vector_search._rounds([], 10) == []


def test_few_or_no_candidates(spark):
    table = spark.createDataFrame([(0, [1.0]), (0, [2.0]), (3, [1.0])], "vec_id long, embedding array<float>")
    found = vector_search.search_vectors(table, table.where("vec_id = 3"), 5)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(3, 1, 0, 131072), (3, 2, 0, 65536)]
    assert vector_search.search_vectors(table, table.limit(0), 5).count() == 0
    assert vector_search.search_vectors(table.limit(0), table, 5).count() == 0
