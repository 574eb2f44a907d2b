"""The wildcard automaton against regular expressions, and verdicts on URLs made up for the tests."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from dimhistory.llm.urls import SITE_RULES, WildcardAutomaton, canonical, judge_urls


def _regex(glob):
    return re.compile("".join({"**": ".*", "*": "[^/]*"}.get(p, re.escape(p)) for p in re.findall(r"\*\*|\*|[^*]+", glob)), re.S)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "b", "/", ".", "é", "*", "x**y"]), max_size=25).map("".join)
                .filter(lambda p: "***" not in p), min_size=1, max_size=9),
       st.lists(st.text("ab/.éxy", max_size=30), max_size=12))
def test_automaton_matches_regular_expressions(patterns, texts):
    got = WildcardAutomaton.of(patterns).match([t.encode() for t in texts])
    assert got.tolist() == [[bool(_regex(p).fullmatch(t)) for p in patterns] for t in texts]


def _plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r, _ in SITE_RULES for h, p in [r.split("/", 1)]
            if (host == h or host.endswith(f".{h}")) and path.startswith(f"/{p}")]
    return host, path, max(fits, key=len, default=None)


def test_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "http://org", "http://org/", "https://A.Example.ORG/es/1?q=/en/1",
            "http://example.org/en/12#x", "http://notexample.org/en/1", "http://x.net/a.org/b", "http://x.com/fr/a", "http://x.com/de/",
            "http://x.com/FR/", "http://cheap-pills.example.com/en/", "http://q.net?x=://org/", "ftp://é.com/fr/\n", "http://x.org:80/",
            "http://a.net/" + "x" * 50_000, "http://org/", "http://x.net/a/b.exe"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    for i, url in enumerate(urls):
        assert (got[i].host, got[i].path, got[i].rule) == _plain(url), url
        if got[i].rule:
            assert got[i].verdict == dict(SITE_RULES)[got[i].rule]
    assert [got[i].verdict for i in (0, 9, 13, 19)] == ["block", "allow", "block", "block"]
    assert judge_urls(pages.limit(0)).count() == 0


def test_home_pages_are_blocked_with_and_without_a_slash(spark):
    urls = ["http://cheap-pills.net", "http://cheap-pills.net/", "http://cheap-pills.net?a=1", "http://ads.x.net#a", "http://x.net", "http://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert got == {0: ("", None, "block"), 1: ("/", None, "block"), 2: ("", None, "block"), 3: ("", None, "block"),
                   4: ("", None, "allow"), 5: ("", None, "allow")}


def test_other_spellings_of_a_page_are_the_same_page(spark):
    assert canonical("u:p@a.net.:80", "/x//y/../%7Ez/.") == "a.net/x/~z/"
    assert canonical("a.net", "") == canonical("a.net", "/..") == canonical("a.net", "/b/..") == "a.net/"
    urls = ["http://x.net/a.EXE", "http://x.net/Login", "http://x.net/%6cogin", "http://x.net/b/../login", "http://ads.x.net:80",
            "http://x.net/logins", "http://x.net/%ff%/news"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages).collect()}
    assert [got[i] for i in range(len(urls))] == ["block"] * 5 + ["allow"] * 2
