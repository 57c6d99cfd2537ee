import re

from haze.llm.url_filter import FOLLOWED, RULES, judge_urls, propagate


def rule_of(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for v, h, p in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.NET/en/1", "http://example.net/en", "https://www.example.net/EN/1?x=/en/", "http://badexample.net/en/1",
            "http://example.com/de/", "http://x.example.com/en/", "http://example.com?u=http://a.net/", "ftp://b.org/fr/a#b", "http://b.org/de/fr/",
            "http://net", "http://net/", "http://a.net:80/", "no url", "", None, "://", "http://example.com/de/\nx", "//a.net/", "http://a..net/q"]
    rows = [(i, u, None, "x") for i, u in enumerate(urls)] + [(None, urls[0], "", "x"), (0, urls[0], None, "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = judge_urls(pages, rules).collect()
    assert len(got) == len(rows)
    for r in got:
        host, path, rule, verdict = rule_of(urls[r["page_id"] or 0])
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == (verdict or r["verdict"])
    assert judge_urls(pages.limit(0), rules).collect() == []


def test_hosts_are_judged_by_their_links(spark):
    link = lambda *hosts: "".join(f'<p><a class="x" HREF="https://{h}/a">t</a><a href="/own">u</a>' for h in hosts)
    pages = [("http://bad.net/", ""), ("http://farm.com/", link("bad.net", "Bad.net")), ("http://second.com/", link("farm.com")),
             ("http://good.org/fr/", link("linked.com")), ("http://linked.com/", link("bad.net", "good.org", "good.org", "good.org")),
             ("http://alone.com/", "<a href='//alone.com/b'>"), ("http://target.com/", "")]
    pages[0] = ("http://bad.net/", link("target.com"))
    df = spark.createDataFrame([(i, *p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    got = {r["host"]: r["verdict"] for r in judge_urls(df, rules).collect()}
    assert got == {"bad.net": "block", "farm.com": "block", "second.com": "block", "good.org": "allow", "linked.com": "allow",
                   "alone.com": "allow", "target.com": "allow"}


def test_scores_equal_repeated_multiplication(spark):
    links = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("c", "d", 1), ("d", "a", 5), ("d", "c", 5)]
    seeds = spark.createDataFrame([("trust", "a"), ("distrust", "d")], "walk string, host string")
    got = {(r["walk"], r["host"]): r["score"] for r in propagate(seeds, spark.createDataFrame(links, "source string, target string, links long")).collect()}
    for walk, seed, edges in (("trust", "a", links), ("distrust", "d", [(b, a, n) for a, b, n in links])):
        want = dict.fromkeys("abcd", 0.0)
        for _ in range(200):
            out = {h: sum(n for a, _, n in edges if a == h) for h in "abcd"}
            want = {h: (1 - FOLLOWED) * (h == seed) + FOLLOWED * sum(want[a] * n / out[a] for a, b, n in edges if b == h) for h in "abcd"}
        assert all(abs(got.get((walk, h), 0) - want[h]) < 0.01 for h in "abcd")
