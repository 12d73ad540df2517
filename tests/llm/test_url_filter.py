from datetime import datetime

from gridflow.llm import url_filter


def day(n):
    return datetime(2024, 1, n)


def test_lists_as_of_fetch_time(spark):
    entries = [  # made-up lists
        ("Bad.example", "block", day(5)), ("bad.example", "remove", day(10)), ("bad.example", "block", day(20)),
        ("good.bad.example", "allow", day(6)), ("site.example/spam/", "block", day(1)), ("x.example", "block", None),
        ("tie.example", "block", day(2)), ("tie.example", "allow", day(2)), (None, "block", day(1)), ("bad.example", "block", day(5)),
    ]
    captures = [
        (1, "http://www.bad.example/a", day(4), False), (2, "http://www.bad.example/a", day(5), True),
        (3, "HTTPS://u:p@BAD.example:80?x", day(9), True), (4, "http://bad.example", day(10), False), (5, "http://bad.example/", day(25), True),
        (6, "http://good.bad.example/", day(7), False), (7, "http://notbad.example/", day(7), False),
        (8, "http://a.site.example/spam/x?y", day(3), True), (9, "http://site.example/spammer", day(3), False),
        (10, "http://tie.example", day(3), False), (11, None, day(3), False), (12, "no url", day(3), False),
        (13, "http://bad.example", None, False), (2, "http://www.bad.example/a", day(5), True), (None, "http://bad.example", day(6), True),
    ]
    table = spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp, expected boolean")
    listed = spark.createDataFrame(entries, "rule string, action string, listed_at timestamp")
    got = [(r.page_id, r.url, r.fetched_at, r.blocked) for r in url_filter.filter_captures(table, listed).collect()]
    assert sorted(got, key=str) == sorted(captures, key=str)
    assert url_filter.filter_captures(table, listed.limit(0)).where("blocked").count() == 0
