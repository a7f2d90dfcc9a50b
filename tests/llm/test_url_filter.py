"""URL rules against a plain loop over all rules."""

from pyspark.sql import functions as F

from topicflow.llm.url_filter import PAGE_RULES, page_verdicts, rule_finder, url_host, url_path

URLS = [None, "", "no scheme", "http://", "HTTP://WWW.Example.COM/en/x?y#z", "https://example.com/en/", "https://example.com/en",
        "https://a.b.example.com/en/1", "https://notexample.com/en/1", "https://x.net/es/", "https://net/fr/?q", "https://x.org/es/",
        "https://example.com:80/en/", "https://example.com?x=/en/", "a://b://c/d", "//x", "https://É.COM/en/", "https://x.com/\n/en/",
        "https://" + "a." * 20_000 + "net/es/" + "x" * 50_000, "https://..com/", "http://www.example.com/en/#"]


def plain(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:end])
        path = rest[end:]
        path = path[:min((path.find(c) for c in "?#" if c in path), default=len(path))]
    fits = [(len(h) + len(p), len(h), h + p, b) for h, p, b in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=None)
    return host, path, best and best[2], best and best[3]


def judged(spark, urls, rules):
    df = spark.createDataFrame([*enumerate(urls)], "k int, url string").withColumn("found", F.lit("theirs"))
    find = rule_finder(spark.createDataFrame(rules, "host string, path string, blocked boolean"))
    out = df.select("k", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p")).withColumn("f", find("h", "p"))
    return {r.k: (r.h, r.p, r.f and r.f.rule, r.f and r.f.blocked) for r in out.collect()}


def test_odd_urls(spark):
    assert judged(spark, URLS, PAGE_RULES) == {k: plain(u, PAGE_RULES) for k, u in enumerate(URLS)}


def test_many_rules_and_ties(spark):
    rules = [(f"h{k}.org", f"/{k % 7}", k % 3 == 0) for k in range(3000)] + [("b.org", "/xy", True), ("a.b.org", "/", False)]
    urls = [f"https://www.h{k}.org/{k % 5}/" for k in range(3000)] + ["https://a.b.org/xyz"]
    assert judged(spark, urls, rules) == {k: plain(u, rules) for k, u in enumerate(urls)}
    assert judged(spark, urls[:1], [(None, "/", True)])[0][2] is None


def test_odd_pages(spark, tmp_path):
    rows = [(1, None), (1, "http://example.com/en/a"), (1, "http://example.com/en/a"), (None, "no scheme")]
    pages = spark.createDataFrame(rows, "page_id long, url string").withColumn("host", F.lit("other"))
    pages.write.parquet(f"{tmp_path}/all/pages.parquet")
    blocked = (1, "example.com", "/en/a", "example.com/en/", "block")
    got = [tuple(r) for r in page_verdicts(spark, f"{tmp_path}/all").collect()]
    assert sorted(got, key=str) == sorted([(1, "", "", None, "allow"), blocked, blocked, (None, "", "", None, "allow")], key=str)
    pages.limit(0).write.parquet(f"{tmp_path}/none/pages.parquet")
    assert page_verdicts(spark, f"{tmp_path}/none").count() == 0


def test_whole_table(spark, small_dir):
    pages = spark.read.parquet(f"{small_dir}/pages.parquet").collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in page_verdicts(spark, small_dir).collect()}
    for page in pages:
        *parts, blocked = plain(page.url, PAGE_RULES)
        assert got[page.page_id] == (*parts, "block" if blocked else "allow")
