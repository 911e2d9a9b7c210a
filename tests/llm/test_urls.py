from ecoledger.llm import urls as module
from ecoledger.llm.urls import RULES, judge_urls

SCHEMA = "page_id long, url string, depth string"


def test_rules_decide_first(spark):
    urls = {None: ("", "", None), "no scheme": ("", "", None), "http://Example.ORG/es/1?x": ("example.org", "/es/1", "example.org/es/"),
            "https://a.b.example.org/en/12#t": ("a.b.example.org", "/en/12", "example.org/en/1"),
            "http://notexample.org/es/": ("notexample.org", "/es/", "org/"), "http://x.com/de/a/b": ("x.com", "/de/a/b", "com/de/"),
            "http://x.com/fr": ("x.com", "/fr", None), "x://y.com?a=/fr/": ("y.com", "", None), "http://com/fr/": ("com", "/fr/", "com/fr/"),
            "http://a.net/1\n2/3": ("a.net", "/1\n2/3", None), "http://ÄB.com/de/": ("Äb.com", "/de/", "com/de/"), "": ("", "", None)}
    rows = [(i, url, "extra") for i, url in enumerate(urls)] * 2 + [(None, "http://z.net/" + "a" * 50_000, None)]
    got = judge_urls(spark.createDataFrame(rows, SCHEMA), RULES, trees=2).collect()
    assert len(got) == len(rows)
    for row in got:
        if row["page_id"] is not None:
            assert (row["host"], row["path"], row["rule"]) == urls[row["url"]]
        assert row["verdict"] == RULES.get(row["rule"], row["verdict"]) and row["verdict"] in ("allow", "block")
        assert row["depth"] in ("extra", None)


def test_trees_learn_the_form_of_blocked_urls(spark):
    ruled = [(i, f"http://good.org/page/{chr(97 + i % 26)}", "") for i in range(60)]
    ruled += [(i, f"http://bad.com/de/{i * 7919}-{i * 104729}?a=1&b=2&c={i}", "") for i in range(60)]
    other = [(1000, "http://other.net/page/q", ""), (1001, "http://other.net/99/12345-9876543?a=1&b=2&c=77", "")]
    got = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(ruled + other, SCHEMA), RULES, trees=3).collect()}
    assert (got[1000], got[1001]) == ("allow", "block")


def test_repeated_urls_are_one_example(spark, monkeypatch):
    pages = [(i, "http://bad.com/de/" + "x" * (i % 20), "") for i in range(1000)] + [(i, f"http://good.org/{i}", "") for i in range(20)]
    kept, store = {}, module.stored
    monkeypatch.setattr(module, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    judge_urls(spark.createDataFrame(pages, SCHEMA), RULES, sample=40, trees=1)
    blocked = kept["labelled-urls"].where("label = 1").select("url_length").collect()
    assert sorted(r["url_length"] for r in blocked) == list(range(18, 38))


def test_one_kind_of_example_and_no_rows(spark):
    df = spark.createDataFrame([(1, "http://a.com/de/", ""), (2, "http://b.net/", "")], SCHEMA)
    assert {r["verdict"] for r in judge_urls(df, RULES).collect()} == {"block"}
    assert judge_urls(df.limit(0), RULES).count() == 0
