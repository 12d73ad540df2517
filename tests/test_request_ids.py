import pytest

from gridflow.sources import fetch


def test_ids_differ_by_round_feed_and_period(spark):
    asked = spark.sql("""
        SELECT feed, DATE'2100-12-31' AS d, p FROM VALUES ('PHYBMDATA'), ('BOD'), ('FUELINST'), ('DISBSAD'), ('TEMP') AS f(feed)
        CROSS JOIN VALUES (1), (2), (50) AS s(p)""")
    ids = [r[0] for n in (0, 1, 255, 256, 65535) for r in asked.select(fetch.request_id("feed", "d", "p", n)).collect()]
    assert len(set(ids)) == len(ids) == 75 and max(ids) < 1 << 43


def test_too_many_rounds_are_refused():
    with pytest.raises(ValueError):
        fetch.request_id("feed", "d", "p", fetch.MOST_ROUNDS)
