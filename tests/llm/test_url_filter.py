"""URL rules against a plain reading of them, one URL at a time."""

import random

from verdant.llm.url_filter import PAGE_RULES, judge_urls, rule_table


def plain(url, rules, default="allow"):
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [
        (len(h + p), len(h), v, h + p)
        for h, p, v in rules
        if (host == h or host.endswith("." + h)) and path.startswith(p)
    ]
    best = max(fits, default=None)
    return host, path, best[3] if best else None, best[2] if best else default


def test_rules_match_plain_reading(spark):
    rnd = random.Random(5)
    rules = PAGE_RULES + (("a.net", "/e", "allow"), ("net", "/es/x/", "block"), ("org", "", "block"), ("dup.org", "/", "allow"), ("dup.org", "/", "block"))
    hosts = ["example.com", "WWW.Example.com", "notexample.com", "a.net", "b.a.net", "net", "x.org", "dup.org", "com:80", "", "é.com", "a..com"]
    paths = ["", "/", "/en", "/en/", "/en/1?x=/fr/", "/es/x/y", "/es/#a", "?q=://net/es/", "/EN/", "/es/\nx"]
    urls = [f"{rnd.choice(['http', 'https', ''])}://{h}{p}" for h in hosts for p in paths]
    urls += [None, "", "no scheme/en/", "://", "http:///en/", "x" * 20000, "http://net/es/" + "y" * 20000] + urls[:7]
    df = spark.createDataFrame([(i, u, "kept", "old") for i, u in enumerate(urls)], "id long, url string, short string, rule string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rule_table(spark, rules)).collect()}
    assert got == {i: plain(u, rules) for i, u in enumerate(urls)}


def test_no_urls_and_no_rules(spark):
    df = spark.createDataFrame([(1, "http://a.com/")], "id long, url string")
    none = rule_table(spark, PAGE_RULES).limit(0)
    assert [tuple(r) for r in judge_urls(df.limit(0), rule_table(spark, PAGE_RULES)).collect()] == []
    assert judge_urls(df, none, default_verdict="block").first().verdict == "block"
