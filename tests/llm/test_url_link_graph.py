import pytest

from cnpguard.llm.url_link_graph import judge_urls

COLUMNS = "page_id long, url string, html string, verdict string"


def judged(spark, rows):
    return {r.page_id: r for r in judge_urls(spark.createDataFrame(rows, COLUMNS)).collect()}


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://A.Example.NET/en/1?q#f", "a.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", "block"),
    ("http://notexample.net/en/1", "notexample.net", "/en/1", "net/", "block"),
    ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("https://x.org/fr/a", "x.org", "/fr/a", "org/fr/", "allow"),
    ("https://x.org?x=://b", "x.org", "", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
])
def test_rules_and_url_parts(spark, url, host, path, rule, verdict):
    r = judged(spark, [(1, url, None, "clash")])[1]
    assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)


def test_distrust_flows_against_links_and_trust_along_them(spark):
    spam, good = '<a href="http://bad.net/x">x</a>', '<a class="y" href=\'//friend.com/\'>y</a>'
    rows = [(1, "http://bad.net/x", "", None), (2, "http://farm.com/a", spam * 3, None), (3, "http://friend.com/a", spam, None),
            (4, "http://www.example.net/en/", good * 9, None), (5, "http://alone.com/", None, None), (5, "http://alone.com/", None, None)]
    found = judged(spark, rows)
    assert {k: r.verdict for k, r in found.items()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}
    assert found[3].trust > found[3].distrust > 0
    assert judge_urls(spark.createDataFrame(rows, COLUMNS)).count() == len(rows)


def test_hosts_that_link_to_a_popular_blocked_host_are_blocked(spark):
    spam, other = '<a href="http://bad.net/x">x</a>', '<a href="http://alone.com/">y</a>'
    farms = [(i, f"http://farm{i}.com/", spam, None) for i in range(300)]
    rows = [*farms, (900, "http://bad.net/x", "", None), (901, "http://alone.com/", "", None), (902, "http://mixed.com/", spam + other * 20, None)]
    found = judged(spark, rows)
    assert {found[i].verdict for i in range(300)} == {"block"}
    assert (found[901].verdict, found[902].verdict) == ("allow", "allow")


def test_no_pages(spark):
    assert judged(spark, []) == {}
