"""Batch ingest of the till feed into a clean baskets table with a quarantine table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.text import split_items
from cartwise.operators.reports import delivered_baskets
from cartwise.sources import sinks

BASKET_TABLE = ["basket_id", "customer_id", "store_id", "checkout_ts", "received_ts", "items", "copies"]


@dataclass(frozen=True)
class IngestResult:
    baskets: DataFrame
    quarantine: DataFrame


def clean_basket_feed(lines: DataFrame) -> IngestResult:
    """One row per delivered basket with parsed items; baskets without items go to quarantine.

    ``received_ts`` is the earliest arrival among the copies and ``copies``
    the number of rows that carried the basket.
    """
    parsed = delivered_baskets(lines).withColumn("items", split_items("line"))
    good = parsed.filter(F.size("items") > 0).select(*BASKET_TABLE)
    bad = parsed.filter(F.size("items") == 0).select("basket_id", "line")
    return IngestResult(good, bad)


def ingest_basket_feed(lines: DataFrame, root: str) -> DataFrame:
    """Write the baskets table and the quarantine table under ``root``; return the committed baskets.

    Both tables are published as new committed versions (see
    :mod:`cartwise.sources.sinks`): a rerun, or a run resumed after a stop,
    commits the same complete table again and never appends duplicates.
    """
    result = clean_basket_feed(lines)
    sinks.publish(result.quarantine, f"{root}/quarantine")
    return sinks.publish_and_read(result.baskets, f"{root}/baskets")
