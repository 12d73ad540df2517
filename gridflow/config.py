"""Shared constants and session helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Number of priced bands per side of a ladder that the profile tracks.
BAND_DEPTH = 5

# Sentinel prices that mark a band as not really on offer:
# 9999 on the outermost offer, -999 and -9999 on the first bid.
OFFER_SENTINELS = (9999.0,)
BID_SENTINELS = (-999.0, -9999.0)

# Settlement periods are counted in this wall-clock zone.
MARKET_TZ = "Europe/London"

# Column names of the eighteen fuel-mix measures, in feed order.
FUEL_MEASURES = (
    "ccgt", "oil", "coal", "nuclear", "wind", "ps", "npshyd", "ocgt", "other",
    "intfr", "intirl", "intned", "intew", "biomass", "intnem", "intelec",
    "intifa2", "intnsl",
)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for tables a job stages or writes for itself.

    It is the cluster's ``spark.checkpoint.dir``, which every executor can
    reach.  On a cluster a job never falls back to a machine-local folder:
    if the setting is missing the job fails with a clear message.  Only a
    ``local[...]`` session, where driver and executors share one machine,
    gets a private temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no cluster to share with: a private
        # temporary folder of this process is the shared folder.
        path = tempfile.mkdtemp(prefix="gridflow-")
        spark.conf.set("spark.checkpoint.dir", path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store prefix) before running this job"
        )
    return path.rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work dir for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the work dir as the SparkContext checkpoint dir and return it."""
    path = work_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
