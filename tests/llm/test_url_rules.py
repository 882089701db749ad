import re

from ledgerline.llm.url_rules import judge_urls, rule_table

RULES = [
    ("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "Example.com", "/de/"), ("allow", "org", "/fr/"),
    ("block", "b.example.org", "/fr/pri"), ("allow", "b.example.org", "/fr/private/x/"), ("block", "bare.io", ""),
    ("allow", "tie.io", "/a"), ("block", "tie.io", "/a"),
]


def plain(url):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [
        (len(h) + len(p), len(h), v == "block", h.lower() + p, v)
        for v, h, p in RULES
        if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return host, path, *(max(fits)[3:] if fits else (None, "allow"))


def test_equals_brute_force(spark):
    urls = [
        None, "", "no scheme", "http://", "http://a.net", "http://a.net?x=/", "http://A.NET/en/", "https://www.example.net/en/1#top",
        "https://example.net/EN/1", "http://x.example.com/de/", "http://example.com/de", "http://notexample.com/de/1", "ftp://b.example.org/fr/private/x/1",
        "http://b.example.org/fr/private", "http://b.example.org/fr/pr", "http://c.org//fr/", "http://bare.io", "http://q.bare.io/x?y", "http://tie.io/ab",
        "http://a.net/" + "d/" * 5000, "http://" + "s." * 3000 + "net/", "http://a.net:80/", "x://y.net/z://w.com/de/", "http://net/", "http://a\n.net/b\nc",
    ]
    rows = [*enumerate(urls), (4, urls[4]), (None, urls[6])]
    pages = spark.createDataFrame([(i, u, "h", "r", "d") for i, u in rows], "page_id long, url string, host string, rule string, digest string")
    found = judge_urls(pages, rule_table(pages, RULES)).collect()
    assert sorted(repr(tuple(r)) for r in found) == sorted(repr((i, *plain(u))) for i, u in rows)
    assert judge_urls(pages.limit(0), rule_table(pages, RULES)).count() == 0
    assert judge_urls(pages, rule_table(pages, [])).where("rule is null and verdict = 'allow'").count() == len(rows)
