from vidpulse.llm import url_filter

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"),
         ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]


def judged(spark, rows, links=None):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    known = spark.createDataFrame(links, "url string, target string") if links else None
    result = url_filter.judge_pages(pages, url_filter.rule_table(spark, RULES), known)
    return {r["page_id"]: tuple(r)[1:] for r in result.collect()}


def test_longest_rule_wins_on_all_subdomains(spark):
    urls = ["https://WWW.Example.com/en/x?q#f", "http://a.example.com/en/", "http://example.com/fr",
            "http://example.com", "http://x.net/es/1", "http://notexample.org/en/", "no-scheme.com/en/",
            None, "", "http://myexample.com/en/x", "http://h.net?x://y.com/", "ftp://É.com/#a"]
    found = judged(spark, [(i, url, None, "x") for i, url in enumerate(urls)])
    assert found[0] == ("www.example.com", "/en/x", "www.example.com/en/", "allow")
    assert found[1] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert found[2] == ("example.com", "/fr", "com/", "allow")
    assert found[3] == ("example.com", "", None, "allow")
    assert found[4] == ("x.net", "/es/1", "net/es/", "block")
    assert found[5] == ("notexample.org", "/en/", None, "allow")
    assert found[6] == found[7] == found[8] == ("", "", None, "allow")
    assert found[9][2:] == ("com/", "allow")
    assert found[10] == ("h.net", "", None, "allow")
    assert found[11] == ("É.com", "/", "com/", "allow")


def test_aliases_share_decisions(spark):
    pages = [(1, "http://a.org/1", '<link href="http://example.com/en/1" rel="canonical">', ""),
             (2, "http://b.org/2", "<link rel=canonical href=/3 >", ""),
             (3, "http://b.org/3", None, ""),
             (4, "http://c.org/4", '<meta http-equiv="refresh" content="0; url=http://x.com/">', ""),
             (5, "http://d.org/5", '<a href="http://example.com/en/1">x</a>', ""),
             (6, "http://x.com/y", None, "")]
    links = [("http://b.org/3", "https://z.net/es/"), ("http://c.org/4", "http://z.net/es/9"),
             ("http://x.com/y", "http://z.net/es/8"), (None, "http://z.net/es/7")]
    found = {page: row[2:] for page, row in judged(spark, pages, links).items()}
    assert found[1] == (None, "block")
    assert found[2] == found[3] == (None, "block")  # 2 by way of 3
    assert found[4] == (None, "allow")  # one alias is allowed, another blocked
    assert found[5] == (None, "allow")  # an ordinary link is no alias
    assert found[6] == ("com/", "allow")  # its own rule comes first


def test_empty_and_repeated_pages(spark):
    assert judged(spark, []) == {}
    pages = spark.createDataFrame([(1, "http://x.com/", None)] * 3, "page_id long, url string, html string")
    assert url_filter.judge_pages(pages, url_filter.rule_table(spark, RULES)).count() == 3


def test_very_long_hosts(spark):
    host = "a." * 100_000
    found = judged(spark, [(1, f"http://{host}net/es/", None, ""), (2, f"http://{host}/es/", None, "")])
    assert found[1][2:] == ("net/es/", "block") and found[2][2:] == (None, "allow")
