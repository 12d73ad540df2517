"""Requesting feed responses from the market data service.

Requests are a DataFrame (one row per feed, settlement date and period, or
per time range); Spark spreads them over tasks and each task calls the
transport for its rows, retrying throttled and failed calls.  The transport
is injected: an HTTP client for the live service (endpoint and key are
caller-supplied), or a folder of landed responses for replays and tests.
Responses come back as payload rows, ready for the parsers in ``feeds``.
"""

from __future__ import annotations

import os
import re
import time
import urllib.error
import urllib.parse
import urllib.request
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridflow.config import MARKET_TZ
from gridflow.functions.time import period_start, settlement_date, settlement_period

# Statuses worth asking again: throttled or a server-side failure.
RETRY_STATUSES = (429, 500, 502, 503, 504)

PAYLOAD_SCHEMA = (
    "payload_id bigint, feed string, settlement_date date, settlement_period int, "
    "requested_at timestamp_ntz, http_status int, body string"
)


class HttpTransport:
    """GET one response per request from ``base_url``.

    ``params`` are added to every call (for example the API key).  ``names``
    gives the service's name for each field of a request; fields that a
    request leaves empty are not sent.
    """

    NAMES = {
        "feed": "feed", "settlement_date": "SettlementDate", "settlement_period": "Period",
        "from_time": "FromDateTime", "to_time": "ToDateTime",
        "unit_id": "BMUnitId", "unit_type": "BMUnitType", "lead_party": "LeadPartyName", "grid_name": "NGCBMUnitName",
    }

    def __init__(self, base_url: str, params: dict | None = None, timeout: float = 60.0, names: dict | None = None):
        self.base_url = base_url
        self.params = dict(params or {})
        self.timeout = timeout
        self.names = self.NAMES | (names or {})

    def query(self, feed: str, settlement_date, settlement_period, **more) -> dict:
        """What a request sends: its own fields, over the fixed parameters."""
        fields = {"feed": feed, "settlement_date": settlement_date, "settlement_period": settlement_period, **more}
        return self.params | {self.names[k]: str(v) for k, v in fields.items() if v is not None}

    def __call__(self, feed: str, settlement_date, settlement_period, **more) -> tuple[int, str | None]:
        q = self.query(feed, settlement_date, settlement_period, **more)
        url = f"{self.base_url}?{urllib.parse.urlencode(q)}"
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as r:
                return r.status, r.read().decode("utf-8", errors="replace")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 503, None


class FolderTransport:
    """Read landed responses from ``<root>/<feed>/<date>/<period>.xml``.

    A missing file answers 404; a time range is answered by the items of all its
    periods.  The folder must be reachable from every executor.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, feed: str, settlement_date, settlement_period, from_time=None, to_time=None, **more) -> tuple[int, str | None]:
        if settlement_period is None:
            return self._range(feed, from_time, to_time)
        path = f"{self.root}/{feed}/{settlement_date}/{settlement_period}.xml"
        if not os.path.exists(path):
            return 404, None
        with open(path, encoding="utf-8") as fh:
            return 200, fh.read()

    def _range(self, feed: str, from_time, to_time) -> tuple[int, str | None]:
        items = []
        start, end = pd.Timestamp(from_time, tz="UTC"), pd.Timestamp(to_time, tz="UTC")
        for at in pd.date_range(start, end, freq="30min", inclusive="left"):
            local = at.tz_convert(MARKET_TZ)
            period = (at - local.normalize()) // pd.Timedelta("30min") + 1
            items += re.findall("<item>.*?</item>", self(feed, local.date(), period)[1] or "", re.DOTALL)
        return 200, f"<response><responseBody><responseList>{''.join(items)}</responseList></responseBody></response>"


def _fetch_rows(transport, retries: int, backoff: float):
    def run(batches):
        for pdf in batches:
            out = []
            for r in pdf.astype(object).where(pdf.notna(), None).to_dict("records"):
                payload_id, period = r.pop("payload_id"), r["settlement_period"]
                r["settlement_period"] = None if period is None else int(period)
                status, body = 0, None
                for attempt in range(retries + 1):
                    status, body = transport(**r)
                    if status not in RETRY_STATUSES:
                        break
                    time.sleep(backoff * (2 ** attempt))
                out.append({
                    "payload_id": int(payload_id),
                    "feed": r["feed"],
                    "settlement_date": r["settlement_date"],
                    "settlement_period": r["settlement_period"],
                    "requested_at": datetime.now(timezone.utc).replace(tzinfo=None),
                    "http_status": int(status),
                    "body": body,
                })
            yield pd.DataFrame(out, columns=[
                "payload_id", "feed", "settlement_date", "settlement_period",
                "requested_at", "http_status", "body",
            ])
    return run


# Feed codes folded into request ids; other feeds get one of the codes from 3 to
# 31 by a hash of their name.
FEED_CODES = {"PHYBMDATA": 0, "BOD": 1, "FUELINST": 2}
MOST_ROUNDS = 1 << 16


def request_id(feed, settlement_date, settlement_period, batch_id: int):
    """A deterministic id per request and load round, ordered by date, period,
    feed and round, so later rounds sort after earlier ones.  It stays under
    2^43, which leaves room for item positions in the load sequence."""
    if not 0 <= batch_id < MOST_ROUNDS:
        raise ValueError(f"load round {batch_id} is not between 0 and {MOST_ROUNDS - 1}")
    code = F.crc32(F.col(feed).cast("binary")) % 29 + 3
    for name, c in FEED_CODES.items():
        code = F.when(F.col(feed) == name, F.lit(c)).otherwise(code)
    days = F.datediff(F.col(settlement_date), F.lit("1970-01-01").cast("date")).cast("bigint")
    return ((days * 64 + F.col(settlement_period)) * 32 + code) * MOST_ROUNDS + F.lit(batch_id)


def _ship_by_value() -> None:
    """Send this module's functions and transports to executors by value, so
    a task does not need the package installed on its machine."""
    import sys

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fetch_feed(
    requests: DataFrame,
    transport,
    retries: int = 3,
    backoff: float = 1.0,
    batch_id: int = 0,
    parallelism: int | None = None,
) -> DataFrame:
    """One payload row per request: the transport's status and body.

    Requests need ``feed``, ``settlement_date`` and ``settlement_period``; those
    for a time range leave the last two empty and have ``from_time`` and
    ``to_time`` instead.  Every further column is handed to the transport.
    Payload ids are derived from the load batch and the request, so a
    retried task gives the same ids.  ``parallelism`` caps concurrent calls
    (one task per slice of requests).
    """
    _ship_by_value()
    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    if "from_time" in requests.columns:
        # a range counts as the request of its first period
        day, period = F.coalesce("settlement_date", settlement_date("from_time")), F.coalesce("settlement_period", settlement_period("from_time"))
    else:
        day, period = F.col("settlement_date"), F.col("settlement_period")
    req = requests.drop("periods").withColumns({"_day": day, "_period": period})
    req = req.withColumn("payload_id", request_id("feed", "_day", "_period", batch_id)).drop("_day", "_period")
    return req.repartition(n).mapInPandas(_fetch_rows(transport, retries, backoff), PAYLOAD_SCHEMA)


def replay(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """Stored payloads as the service's answer: all of a requested feed and period,
    or of the periods in a requested time range."""
    last = F.timestamp_add("MINUTE", F.lit(-30), F.col("to_time"))
    asked = requests.select("feed", F.explode(F.sequence("from_time", last, F.expr("INTERVAL 30 MINUTES"))).alias("_at"))
    timed = payloads.withColumn("_at", period_start("settlement_date", "settlement_period"))
    return timed.join(asked, ["feed", "_at"], "left_semi").drop("_at")
