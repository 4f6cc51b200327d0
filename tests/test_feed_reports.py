"""Consistency of the feed-level jobs with the raw table they read."""

import os

import duckdb

from cartwise.plans import jobs


def _raw(data_root, sql):
    path = os.path.join(data_root, "sf0.001", "basket_lines.parquet")
    return duckdb.connect().execute(sql.format(t=f"read_parquet('{path}')")).fetchone()


def test_line_numbers_cover_every_stored_row(spark, data_root):
    df = jobs.basket_ids(spark, os.path.join(data_root, "sf0.001"))
    indexes = sorted(r.line_index for r in df.collect())
    (rows,) = _raw(data_root, "SELECT count(*) FROM {t}")
    assert indexes == list(range(rows))


def test_daily_report_adds_up_to_the_table(spark, data_root):
    report = jobs.feed_quality_report(spark, os.path.join(data_root, "sf0.001")).collect()
    rows, baskets, anonymous = _raw(
        data_root,
        "SELECT count(*), count(DISTINCT basket_id), "
        "count(DISTINCT basket_id) FILTER (WHERE basket_id NOT IN (SELECT basket_id FROM {t} WHERE customer_id IS NOT NULL)) FROM {t}",
    )
    assert sum(r.rows for r in report) == rows
    assert sum(r.baskets for r in report) == baskets
    assert sum(r.anonymous for r in report) == anonymous
    assert all(r.unknown_items <= r.items and r.redelivered <= r.baskets for r in report)
