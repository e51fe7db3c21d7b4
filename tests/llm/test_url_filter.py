from collections import Counter

from farelane.llm.url_filter import judge_urls, page_verdicts

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]


def plain(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("#")[0].split("?")[0]
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, None))


# Made-up addresses.
URLS = [None, "", "no scheme", "http://", "HTTP://A.Example.COM/en/x?y#z", "http://www.example.com/en/", "http://x.net?/es/", "http://x.net/es/a",
        "http://net/fr/", "http://xcom/", "http://ÄB.org/ä b\nc", "http://com", "http://a.com?q=http://b.net/es/", "x://y://z/en/", "http://e.com/\u2028/en"]


def test_rules_and_parts_of_odd_urls(spark):
    pages = spark.createDataFrame([(k, u, "other", "other") for k, u in enumerate(URLS)] + [(None, None, "", "")], "page_id bigint, url string, host string, bad string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (None, 1)], "id bigint, bad int")
    rows = judge_urls(pages, labels).collect()
    assert len(rows) == len(URLS) + 1
    for r in rows:
        host, path, rule, verdict = plain(URLS[r.page_id]) if r.page_id is not None else plain(None)
        assert (r.host, r.path, r.rule) == (host, path, rule)
        assert r.verdict == verdict if verdict else r.verdict in ("allow", "block")
    assert judge_urls(pages.limit(0), labels.limit(0)).count() == 0


def test_every_page_is_judged(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()
    assert Counter(tuple(r)[:4] for r in page_verdicts(spark, odd).collect()) == Counter((p.page_id, *plain(p.url)[:3]) for p in pages)


def test_learns_a_bad_branch_and_merges_the_rest(spark):
    """One host with a spoilt forum and three clean sections with numbered pages."""
    pages = [(k, f"http://site.org/{('forum', 'news', 'wiki', 'shop')[k % 4]}/{k}.html") for k in range(400)]
    labels = [(k, int(k % 4 == 0)) for k in range(0, 400, 1) if k % 3]
    rows = judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), spark.createDataFrame(labels, "id bigint, bad int")).collect()
    assert {(r.page_id % 4 == 0, r.verdict) for r in rows} == {(True, "block"), (False, "allow")}
    assert next(r.template for r in rows if r.page_id == 4) == "/forum/*"
