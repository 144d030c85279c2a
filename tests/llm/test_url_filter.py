from tidemark.llm import url_filter

PAGES = "page_id long, url string, html string"


def judge(spark, urls, listing=()):
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)], PAGES)
    keys = spark.createDataFrame([(k,) for k in listing], "key string")
    return [tuple(r)[1:] for r in sorted(url_filter.judge_urls(pages, keys).collect(), key=lambda r: r.page_id)]


def test_rules_and_parts(spark):
    assert judge(spark, [
        "https://WWW.Example.com/en/a?x=/en/", "http://blog.example.com/en/1#t", "http://example.com/EN/1", "http://a.net/es/",
        "http://a.net", "http://net/fr/x", "http://notexample.com/en/", "no scheme", None, "http://com?q", "x://y://com/",
    ]) == [
        ("www.example.com", "/en/a", "www.example.com/en/", "allow"), ("blog.example.com", "/en/1", "example.com/en/", "block"),
        ("example.com", "/EN/1", "com/", "allow"), ("a.net", "/es/", "net/es/", "block"), ("a.net", "", None, "allow"),
        ("net", "/fr/x", "net/fr/", "block"), ("notexample.com", "/en/", "com/", "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("com", "", None, "allow"), ("y:", "//com/", None, "allow"),
    ]


def test_listed_urls_are_found_exactly(spark):
    urls = [f"https://m.site{i}.org/p/{i}.html?ref=1" for i in range(3000)]
    listing = [f"site{i}.org/p/{i}" for i in range(0, 6000, 3)] * 2 + [None]
    verdicts = [v for *_, v in judge(spark, urls, listing)]
    assert verdicts == ["block" if i % 3 == 0 else "allow" for i in range(3000)]


def test_filter_rejects_most_other_keys(spark):
    keys = spark.range(20_000).selectExpr("cast(id as string) as key")
    tested = url_filter.listed(spark.range(20_000, 30_000).selectExpr("cast(id as string) as key"), keys)
    assert tested.where("is_listed").count() == 0 and tested.count() == 10_000


def test_mirrors_are_listed_once_served_elsewhere(spark):
    html = "<nav>{}</nav><article>same story</article>"
    pages = spark.createDataFrame([(1, "http://a.org/x", html.format(1)), (2, "http://b.org/x", html.format(2)),
                                   (3, "http://a.org/y", html.format(3)), (4, "http://c.org/z", "<p>none</p>"), (5, None, None)], PAGES)
    assert [r.key for r in url_filter.mirrored_pages(pages).collect()] == ["b.org/x"]


def test_pages_that_differ_in_their_query_are_told_apart(spark):
    story = "<article>Same story</article>"
    rows = [(1, "http://first.org/a", story), (2, "http://www.farm.org/page?id=1#top", story), (3, "http://farm.org/page?id=2", "<article>Own</article>"),
            (4, "https://m.farm.org/page?id=1", "x"), (4, "https://m.farm.org/page?id=1", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as host", "2 as key", "3 as path")
    found = sorted((r.page_id, r.verdict) for r in url_filter.judge_urls(pages, url_filter.mirrored_pages(pages)).collect())
    assert found == [(1, "allow"), (2, "block"), (3, "allow"), (4, "block"), (4, "block")]
    empty = pages.limit(0)
    assert url_filter.judge_urls(empty, url_filter.mirrored_pages(empty)).count() == 0


def plain_verdict(url):
    """Host, path, rule and verdict by trying every rule on every URL."""
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}
    _, found, rest = (url or "").partition("://")
    rest = min((rest.split(mark)[0] for mark in "?#"), key=len) if found else ""
    host, slash, path = rest.partition("/")
    host, path = "".join(c.lower() if c.isascii() else c for c in host), slash + path
    fitting = [rule for rule in rules if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith(rule[rule.index("/"):])]
    best = max(fitting, key=len, default=None)
    return host, path, best, rules.get(best, "allow")


def test_rules_match_trying_every_rule(spark):
    import random

    rng = random.Random(6)
    parts = ["http", "://", "://", "/", "?", "#", ".", "www.", "example", ".com", "Com", ".net", "NET", "/en/", "/es/", "/fr/", "en", "É", " ", ":80"]
    urls = [None, ""] + ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(1500)]
    urls += ["x://" + "".join(rng.choices(["www.", "example", ".com", ".net", "a"], k=3)) + rng.choice(["/en/", "/es/", "/fr/1", "?/en/"]) for _ in range(1500)]
    for url, found in zip(urls, judge(spark, urls)):
        assert found == plain_verdict(url), url
