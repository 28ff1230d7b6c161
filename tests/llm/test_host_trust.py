"""Hosts, rules and the spread of trust against plain Python."""

import re

import numpy as np

from lathe.llm.host_trust import RULES, judge, spread


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for _, r in RULES if (host == r.split("/")[0] or host.endswith("." + r.split("/")[0])) and path.startswith(r[r.index("/") :])]
    return host, path, max(fits, key=len, default=None)


def test_rules(spark, small_dir, odd_dir):
    urls = ["http://A.Example.NET/en/x?y", "http://net", "http://net/", "x://example.com/de/#a", "x://badexample.com/de/", "ftp://É.org/fr/", "a://b://c.net/d", "no host", "", None, "http://x.org?/fr/", "http://x\n.org/fr/\n?"]
    frames = [spark.read.parquet(f"{f}/pages.parquet") for f in (small_dir, odd_dir)]
    pages = frames[0].union(frames[1]).union(spark.createDataFrame([(-i, u, None) for i, u in enumerate(urls)], frames[0].schema))
    rows = judge(pages).collect()
    assert len(rows) == pages.count()
    kind = {r: v for v, r in RULES}
    for r in rows:
        assert (r.host, r.path, r.rule) == plain(r.url)
        assert r.verdict == kind[r.rule] if r.rule else r.verdict in ("allow", "block")


def test_who_links_to_blocked_hosts_is_blocked(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    pages = [(1, "http://bad.net/", ""), (2, "http://farm.com/a", link("bad.net")), (3, "http://good.org/fr/", link("fine.com")),
             (4, "http://fine.com/a", link("bad.net", "good.org")), (5, "http://alone.com/a", None), (6, "http://up.com/a", link("farm.com"))]
    found = {r.page_id: r.verdict for r in judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow", 6: "block"}


def test_a_blocked_host_with_many_linkers_blocks_them_all(spark):
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    # Some also have other links, or a little trust.
    pages = [(i, f"http://h{i}.com/", link("bad.net", *[f"other{k}.com" for k in range(i % 20)])) for i in range(400)]
    pages += [(400, "http://bad.net/", ""), (401, "http://good.org/fr/", link("h0.com", *[f"fine{k}.com" for k in range(9)])), (402, "http://fine1.com/", "")]
    found = {r.page_id: r.verdict for r in judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == dict.fromkeys(range(401), "block") | {401: "allow", 402: "allow"}


def test_blocked_hosts_without_pages_count(spark):
    pages = [(1, "http://farm.com/", '<a href="http://Never.Seen.net/en/x">x</a>'), (2, "http://up.com/", '<a href="//farm.com">x</a>'), (3, "http://fine.com/", '<a href="http://example.com/de/">x</a>')]
    found = {r.page_id: r.verdict for r in judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "block", 2: "block", 3: "allow"}


def test_hosts_with_a_port_meet_their_links(spark):
    link = lambda host: f'<a href="http://{host}/x">x</a>'
    pages = [(1, "http://user@farm.com:8080/", link("bad.net:81")), (2, "http://up.com/", link("farm.com:8080")), (3, "http://fine.com:/", link("far.com"))]
    found = {r.page_id: (r.host, r.verdict) for r in judge(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: ("user@farm.com:8080", "block"), 2: ("up.com", "block"), 3: ("fine.com:", "allow")}


def test_spread_is_personalised_pagerank(spark):
    rng = np.random.default_rng(0)
    links = np.unique(rng.integers(0, 12, (40, 2)), axis=0)
    edges = spark.createDataFrame([("w", str(a), str(b)) for a, b in links], "walk string, source string, target string")
    found = {int(r.host): r.value for r in spread(edges, spark.createDataFrame([("w", "3"), ("w", "5")], "walk string, host string")).collect()}
    step, start = np.zeros((12, 12)), np.isin(np.arange(12), (3, 5)) * 0.15
    for a, b in links:
        step[b, a] = 0.85 / (links[:, 0] == a).sum()
    value = start
    for _ in range(12):
        value = step @ value + start
    assert np.allclose([found.get(i, 0) for i in range(12)], value)


def test_no_pages(spark, small_dir):
    assert judge(spark.read.parquet(f"{small_dir}/pages.parquet").limit(0)).count() == 0
