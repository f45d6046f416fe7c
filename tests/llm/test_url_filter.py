import random

from tickfold.llm.url_filter import RULES, filter_urls


def expected(url):
    host, path = "", ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for r in RULES if (host == r[1] or host.endswith("." + r[1])) and path.startswith(r[2])]
    best = max(fits, key=lambda r: len(r[1] + r[2]), default=None)
    return host, path, best and best[1] + best[2], best[0] if best else "allow"


def test_matches_brute_force(spark):
    rng = random.Random(1)
    hosts = ["org", "example.org", "A.Example.ORG", "notexample.org", "x.com", "com", "net", "", "é.com", "org.", "a..org:80"]
    paths = ["", "/", "/es/", "/es", "/en/1", "/en/12?x=/es/", "/en/2", "/fr/x#y", "/de/?q", "?/es/", "#/", "/fr/\n/de/", "/de/" + "x" * 50_000]
    urls = [rng.choice(["http", "HTTPS", "", "a://b"]) + "://" + h + p for h in hosts for p in paths] + [None, "", "example.org/es/", "://"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls + urls[:3])], "page_id long, url string, rule string")
    got = filter_urls(pages, RULES)
    assert got.columns == ["page_id", "url", "host", "path", "rule", "verdict"]
    for row in got.collect():
        assert tuple(row)[2:] == expected(row["url"]), row["url"]
    assert filter_urls(pages.limit(0), RULES).count() == 0
    assert {r["verdict"] for r in filter_urls(pages, [], "block").collect()} == {"block"}
