"""Market feed payloads: parsing, typing and quarantine.

A payload is one XML response per request, stored as text with its feed
name, requested settlement date and period, and HTTP status.  Items sit at
``response/responseBody/responseList/item`` and every field is text.  Spark's
``from_xml`` parses each body on the executors and holds it against a schema
that only fixes its root, so the whole text has to be one well-formed document:
text or a second root after the first makes it malformed.  Such a body lands in
the corrupt-record column instead of failing the job, so bad payloads are set
aside and their periods fetched again.
"""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridflow.config import FUEL_MEASURES
from gridflow.functions.time import parse_feed_time

PHYSICAL = "PHYBMDATA"
LADDER = "BOD"
FUEL = "FUELINST"

# Item fields of each feed, as they appear in the XML.
PHYSICAL_FIELDS = (
    "recordType", "bmUnitID", "settlementPeriod", "timeFrom", "timeTo",
    "pnLevelFrom", "pnLevelTo", "melLevelFrom", "melLevelTo", "milLevelFrom", "milLevelTo",
    "bidOfferAcceptanceNumber", "acceptanceTime", "bidOfferLevelFrom", "bidOfferLevelTo",
    "activeFlag", "deemedBidOfferFlag", "soFlag", "storProviderFlag",
    "rrInstructionFlag", "rrScheduleFlag",
)
LADDER_FIELDS = (
    "bmUnitID", "bidOfferPairNumber", "timeFrom", "timeTo",
    "bidOfferLevelFrom", "bidOfferLevelTo", "bidPrice", "offerPrice",
)
FUEL_FIELDS = ("publishingPeriodCommencingTime", "settlementPeriod") + FUEL_MEASURES

FIELDS = {PHYSICAL: PHYSICAL_FIELDS, LADDER: LADDER_FIELDS, FUEL: FUEL_FIELDS}

CORRUPT = "_corrupt_record"

# Level columns of each physical record type.
LEVEL_FIELDS = {
    "PN": ("pnLevelFrom", "pnLevelTo"),
    "MEL": ("melLevelFrom", "melLevelTo"),
    "MIL": ("milLevelFrom", "milLevelTo"),
}

# Acceptance flags: output column and XML field.
FLAG_FIELDS = (
    ("active_flag", "activeFlag"),
    ("deemed_bid_offer_flag", "deemedBidOfferFlag"),
    ("so_flag", "soFlag"),
    ("stor_provider_flag", "storProviderFlag"),
    ("rr_instruction_flag", "rrInstructionFlag"),
    ("rr_schedule_flag", "rrScheduleFlag"),
)


def document_schema(fields) -> T.StructType:
    """Schema of a response document with text item fields."""
    item = T.StructType([T.StructField(f, T.StringType()) for f in fields])
    return T.StructType([
        T.StructField("responseBody", T.StructType([
            T.StructField("responseList", T.StructType([
                T.StructField("item", T.ArrayType(item)),
            ])),
        ])),
        T.StructField(CORRUPT, T.StringType()),
    ])


XML_OPTIONS = {
    "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "false",
}

# The schema of a response's root, next to this file.
ROOT_SCHEMA = Path(__file__).with_name("response.xsd")
# A document whose first element is a response.
RESPONSE = r"^(\s|\x{FEFF}|<\?[^>]*>|<!--(?s:.*?)-->|<![^>-]*>)*<response[\s/>]"


def _ship_root_schema(spark: SparkSession) -> str:
    """Send the root's schema to every executor; returns its name there."""
    sc = spark.sparkContext
    if not any(f.endswith("/" + ROOT_SCHEMA.name) for f in sc.listFiles):
        sc.addFile(str(ROOT_SCHEMA))
    return ROOT_SCHEMA.name


def parse_payloads(payloads: DataFrame, fields) -> DataFrame:
    """Parse each body; add ``items`` (array, possibly null) and ``reason``.

    ``reason`` is null when the payload yields items, else ``no_body`` (null
    or blank body), ``malformed`` (not a well-formed document, truncated text
    included) or ``no_items`` (no item element, or another root).
    """
    strict = XML_OPTIONS | {"rowValidationXSDPath": _ship_root_schema(payloads.sparkSession)}
    # Conditions on a plain column would each parse the body again; a generated row is parsed once.
    p = payloads.withColumn("_doc", F.explode(F.array(F.from_xml("body", document_schema(fields), strict))))
    items = F.col("_doc.responseBody.responseList.item")
    blank = F.col("body").isNull() | ~F.col("body").rlike(r"\S")
    bad = F.col("_doc").isNull() | F.col(f"_doc.{CORRUPT}").isNotNull()
    other = F.from_xml(F.col("body"), f"{CORRUPT} string", XML_OPTIONS)
    other_root = ~F.col("body").rlike(RESPONSE) & other.isNotNull() & other[CORRUPT].isNull()
    reason = (
        F.when(blank, F.lit("no_body"))
        .when(bad, F.when(other_root, F.lit("no_items")).otherwise(F.lit("malformed")))
        .when(F.coalesce(F.size(items), F.lit(0)) < 1, F.lit("no_items"))
    )
    return (
        p.withColumn("reason", reason)
        .withColumn("items", F.when(F.col("reason").isNull(), items))
        .drop("_doc")
    )


def explode_items(parsed: DataFrame) -> DataFrame:
    """One row per item with its payload id and position in the document."""
    return parsed.filter(F.col("reason").isNull()).select(
        "payload_id", "feed", "settlement_date",
        F.col("settlement_period").alias("request_period"),
        F.posexplode("items").alias("item_pos", "item"),
    )


def feed_items(payloads: DataFrame, feed: str) -> DataFrame:
    """Items of one feed's well-formed payloads."""
    p = payloads.filter(F.col("feed") == feed)
    return explode_items(parse_payloads(p, FIELDS[feed]))


def quarantine(payloads: DataFrame) -> DataFrame:
    """Every payload that yields no item, with the reason.

    Each payload is judged alone; status codes are kept but do not decide.
    """
    # Whether there is an item does not depend on its fields, so one scan serves all feeds.
    return parse_payloads(payloads, ("settlementPeriod",)).where("reason IS NOT NULL").select(
        "payload_id", "feed", "settlement_date", "settlement_period", "http_status", "reason"
    )


def _text(field: str) -> Column:
    return F.col("item." + field)


def _trimmed(field: str) -> Column:
    return F.btrim(_text(field), F.lit(" \t\r\n"))


def _int(field: str) -> Column:
    return _text(field).try_cast("int")


def _double(field: str) -> Column:
    return _text(field).try_cast("double")


def typed_levels(items: DataFrame) -> DataFrame:
    """Plan and limit segments (PN, MEL, MIL) from physical-feed items."""
    rt = _trimmed("recordType")
    lvl_from = F.lit(None).cast("double")
    lvl_to = F.lit(None).cast("double")
    for name, (f_from, f_to) in LEVEL_FIELDS.items():
        lvl_from = F.when(rt == name, _double(f_from)).otherwise(lvl_from)
        lvl_to = F.when(rt == name, _double(f_to)).otherwise(lvl_to)
    return items.filter(rt.isin(*LEVEL_FIELDS)).select(
        "payload_id",
        "item_pos",
        rt.alias("record_type"),
        _trimmed("bmUnitID").alias("unit_id"),
        _int("settlementPeriod").alias("settlement_period"),
        parse_feed_time(_text("timeFrom")).alias("from_time"),
        lvl_from.alias("from_level"),
        parse_feed_time(_text("timeTo")).alias("to_time"),
        lvl_to.alias("to_level"),
    )


LEVEL_ITEM_CONTENT = (
    "record_type", "unit_id", "settlement_period",
    "from_time", "from_level", "to_time", "to_level",
)


def distinct_level_items(levels: DataFrame) -> DataFrame:
    """One row per distinct item content, with the lowest payload id."""
    return levels.groupBy(*LEVEL_ITEM_CONTENT).agg(
        F.min("payload_id").alias("payload_id")
    ).select("payload_id", *LEVEL_ITEM_CONTENT)


ACCEPTANCE_KEY = ("unit_id", "acceptance_number", "from_time", "settlement_period")


def typed_acceptances(items: DataFrame) -> DataFrame:
    """Accepted-instruction segments (BOALF) from physical-feed items."""
    rt = _trimmed("recordType")
    flags = [_text(src).alias(dst) for dst, src in FLAG_FIELDS]
    return items.filter(rt == "BOALF").select(
        "payload_id",
        "item_pos",
        _trimmed("bmUnitID").alias("unit_id"),
        _text("bidOfferAcceptanceNumber").try_cast("bigint").alias("acceptance_number"),
        _int("settlementPeriod").alias("settlement_period"),
        parse_feed_time(_text("acceptanceTime")).alias("acceptance_time"),
        parse_feed_time(_text("timeFrom")).alias("from_time"),
        _double("bidOfferLevelFrom").alias("from_level"),
        parse_feed_time(_text("timeTo")).alias("to_time"),
        _double("bidOfferLevelTo").alias("to_level"),
        *flags,
    )


def first_per_key(df: DataFrame, keys) -> DataFrame:
    """One row per key: lowest payload id, then first in document order."""
    cols = [c for c in df.columns if c not in keys]
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*cols), F.struct("payload_id", "item_pos")).alias("_r"))
        .select(*keys, "_r.*")
    )


def unique_acceptances(typed: DataFrame) -> DataFrame:
    """One acceptance row per unit, number, start and period."""
    keyed = typed.dropna(subset=list(ACCEPTANCE_KEY))
    out = first_per_key(keyed, ACCEPTANCE_KEY)
    return out.select(
        "payload_id", "unit_id", "acceptance_number", "settlement_period", "acceptance_time",
        "from_time", "from_level", "to_time", "to_level", *[d for d, _ in FLAG_FIELDS],
        "item_pos",
    )


def typed_pairs(items: DataFrame) -> DataFrame:
    """Bid-offer pairs from ladder-feed items; the period is the request's.

    The pair number is read as a number and truncated, so ``1.0`` is 1.  An
    item with any field missing or unparseable is dropped.
    """
    out = items.select(
        "payload_id",
        "item_pos",
        _trimmed("bmUnitID").alias("unit_id"),
        _double("bidOfferPairNumber").try_cast("int").alias("pair_number"),
        F.col("request_period").alias("settlement_period"),
        parse_feed_time(_text("timeFrom")).alias("from_time"),
        _double("bidOfferLevelFrom").alias("from_level"),
        parse_feed_time(_text("timeTo")).alias("to_time"),
        _double("bidOfferLevelTo").alias("to_level"),
        _double("bidPrice").alias("bid_price"),
        _double("offerPrice").alias("offer_price"),
    )
    return out.dropna()


def typed_fuel_mix(items: DataFrame) -> DataFrame:
    """One typed row per fuel-mix item; unparseable items are dropped."""
    out = items.select(
        "payload_id",
        "item_pos",
        parse_feed_time(_text("publishingPeriodCommencingTime")).alias("ts"),
        _int("settlementPeriod").alias("settlement_period"),
        *[_int(m).alias(m) for m in FUEL_MEASURES],
    )
    return out.dropna()


def unique_fuel_mix(typed: DataFrame) -> DataFrame:
    """One fuel-mix row per publish time and period."""
    out = first_per_key(typed, ("ts", "settlement_period"))
    return out.select("payload_id", "ts", "settlement_period", *FUEL_MEASURES, "item_pos")


# Sequence numbers kept for the items of one payload.
ITEM_PLACES = 2 ** 20


def payload_of(seq: str = "ingest_seq") -> Column:
    """The payload id in a sequence of :func:`stamp_ingest`."""
    return F.floor(F.col(seq) / F.lit(Decimal(ITEM_PLACES))).cast("bigint")


def stamp_ingest(df: DataFrame, batch_id: int, ingested_at, order_cols=("payload_id", "item_pos")) -> DataFrame:
    """Add ``ingested_at`` and a deterministic ``ingest_seq``.

    The sequence is ``payload_id * 2^20 + item position``, a decimal that has
    room for every payload id: a retried task produces the same numbers, later
    payloads sort after earlier ones, and no global sort is needed.
    ``batch_id`` is for callers whose payload ids repeat across loads: it is
    added above the payload bits.
    """
    pid, pos = order_cols
    seq = (
        F.lit(Decimal(int(batch_id) * 2 ** 84))
        + F.col(pid).cast("decimal(19,0)") * F.lit(Decimal(ITEM_PLACES))
        + F.col(pos)
    ).cast("decimal(38,0)")
    return df.withColumn("ingest_seq", seq).withColumn(
        "ingested_at", F.lit(str(ingested_at)).cast("timestamp_ntz")
    )
