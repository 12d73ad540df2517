"""gridflow: balancing-market analytics on Apache Spark.

The package turns raw market feeds (physical notifications, export limits,
accepted instructions, bid-offer ladders and the national fuel mix) into
half-hourly energy, income and price profiles per generating unit, reconciles
them with independent exports, and reports on wind curtailment, prices and
load factor across a fleet.

Layout:

* ``functions``  -- Column-level helpers (time, numbers, text).
* ``sources``    -- readers, feed parsers and table sinks.
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``plans``      -- end-to-end jobs composed from the operators.
* ``streaming``  -- Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
