"""Independent half-hourly exports delivered as CSV files.

The files carry a ``Start Time (BST)`` column of ``dd/MM/yyyy HH:mm``
London wall-clock text and one column per measure; each file holds one
unit.  Reading maps the headers to the table columns used by the
reconciliation, adds the unit and the line order (which resolves the
repeated autumn hour), and leaves the time as text for ``local_to_utc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Export headers of the dispatch file and the columns they become.
DISPATCH_HEADERS = {
    "Pre-Balancing Dispatch (FPN) (MW)": "fpn_mw",
    "Expected Metered Dispatch (MW)": "expected_metered_mw",
    "Total Accepted Bid Level (MW)": "accepted_bid_level_mw",
    "Total Accepted Offer Level (MW)": "accepted_offer_level_mw",
    "Total Accepted Undo Bid Volume (MW)": "accepted_undo_bid_mw",
    "Total Accepted Undo Offer Volume (MW)": "accepted_undo_offer_mw",
    "Accepted Bid Price (?/MWh)": "accepted_bid_price",
    "Accepted Offer Price (?/MWh)": "accepted_offer_price",
}

# Export headers of the declared-bids file and the columns they become.
BID_HEADERS = {
    "Pre-Balancing Dispatch (FPN) (MW)": "fpn_mw",
    **{f"Decl. Bid Level +{k} (MW)": f"decl_bid_level_{k}_mw" for k in range(1, 6)},
    **{f"Decl. Bid Price +{k} (?/MWh)": f"decl_bid_price_{k}" for k in range(1, 6)},
    "Accepted Bid Price (?/MWh)": "accepted_bid_price",
}

TIME_HEADER = "Start Time (BST)"


def read_benchmark_csv(spark: SparkSession, path: str, unit_id: str, headers=None) -> DataFrame:
    """Read one unit's export file into the benchmark table layout.

    ``row_seq`` grows with the line order of the file (splits of one file
    are numbered in file order), which is all the repeated autumn hour needs
    to tell its first and second occurrence apart.
    """
    headers = headers or DISPATCH_HEADERS
    raw = (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    cols = [
        F.lit(unit_id).alias("unit_id"),
        F.col(f"`{TIME_HEADER}`").alias("start_time_local"),
    ]
    for header, name in headers.items():
        if header in raw.columns:
            cols.append(F.col(f"`{header}`").try_cast("double").alias(name))
        else:
            cols.append(F.lit(None).cast("double").alias(name))
    order = F.monotonically_increasing_id()
    return raw.select(order.alias("row_seq"), *cols).select(
        "unit_id", "row_seq", "start_time_local", *headers.values()
    )
