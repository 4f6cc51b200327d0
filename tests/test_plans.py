"""Physical-plan checks: column pruning and filter pushdown reach the Parquet scans."""

import os
import re

from cartwise.plans import jobs


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"FileScan parquet \[([^\]]*)\].*?PushedFilters: \[([^\]]*)\]", plan)


def test_categorize_reads_only_needed_columns(spark, data_root):
    df = jobs.categorize_items(spark, os.path.join(data_root, "sf0.001"))
    scans = _scans(df)
    till = [cols for cols, _ in scans if "line#" in cols and "basket_id" in cols]
    assert till, scans
    for cols in till:
        assert "received_ts" not in cols and "store_id" not in cols
    pushed = " ".join(f for _, f in scans)
    assert "IsNotNull(customer_id)" in pushed
    assert "cancelled" in pushed


def test_late_baskets_reads_four_columns(spark, data_root):
    df = jobs.late_baskets(spark, os.path.join(data_root, "sf0.001"))
    (cols, _), = _scans(df)
    names = {c.split("#")[0] for c in cols.split(",")}
    assert names == {"basket_id", "store_id", "checkout_ts", "received_ts"}
