import datetime as dt

from tally.llm import url_lists


def test_entries_may_end_in_a_slash(spark):
    day = dt.datetime(2024, 1, 1)
    entries = ["example.com/ads/", "Bad.org/", "other.net/a//b//"]
    changes = spark.createDataFrame([("list", p, "block", day) for p in entries], "list_name string, pattern string, action string, changed_at timestamp")
    urls = {
        "http://example.com/ads/x": False, "http://example.com/ads": False, "http://example.com/adsense": True,
        "http://www.bad.org/": False, "http://other.net/a/b/c": False, "http://other.net/a": True,
    }
    captures = spark.createDataFrame([(u, day + dt.timedelta(days=1)) for u in urls], "url string, fetched_at timestamp")
    assert {r.url: r.allowed for r in url_lists.judge(captures, changes).collect()} == urls
