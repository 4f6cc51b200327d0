"""Parsing of the raw feeds and the taxonomy, including dirty input (all rows are made up for the tests)."""

from cartwise.sources import feeds
from cartwise.sources import taxonomy as tax
from tests import fixtures


def test_messy_line_is_cleaned(spark):
    lines = fixtures.basket_lines(spark, [(1, 7, "a, ,b,\t\r"), (2, 7, "\x00 VOID\t"), (3, None, "")])
    got = {r.basket_id: r.items for r in feeds.read_baskets(lines).collect()}
    assert got == {1: ["a", "b"], 2: ["VOID"], 3: []}


def test_case_inner_spaces_and_repeats_are_kept(spark):
    lines = fixtures.basket_lines(spark, [(1, 7, " Milk ,milk,  rye  bread ,milk")])
    assert feeds.read_baskets(lines).collect()[0].items == ["Milk", "milk", "rye  bread", "milk"]


def test_redelivered_basket_collapses(spark):
    rows = [(1, 7, "a,b"), (1, 7, "a,b"), (2, 8, "c")]
    assert feeds.read_baskets(fixtures.basket_lines(spark, rows)).count() == 2


def test_pseudo_customer_is_md5_bucket(spark):
    import hashlib

    lines = fixtures.basket_lines(spark, [(12345, None, "a"), (6, 99, "b")])
    got = {r.basket_id: (r.customer_id, r.pseudo) for r in feeds.assign_customers(lines, seed=0, n=1000).collect()}
    expected = int(hashlib.md5(b"0:12345").hexdigest()[:8], 16) % 1000
    assert got == {12345: (expected, True), 6: (99, False)}


def test_taxonomy_fields(spark):
    lines = fixtures.taxonomy_lines(
        spark,
        ["product,category", "", "milk", "milk,", "a/b, X / Y / leaf , extra", "c , Dairy/?", "d,?"],
    )
    levels = {r.line_no: r for r in tax.taxonomy_levels(tax.read_taxonomy(lines)).collect()}
    assert levels[0].product == "product" and levels[0].categories == ["category", ""]
    assert levels[2].path is None and levels[2].categories == ["", ""]
    assert levels[3].path == "" and (levels[3].class_ if hasattr(levels[3], "class_") else levels[3]["class"]) == ""
    assert levels[4].product == "a/b" and levels[4].categories == ["X", "Y", "leaf"]
    reasons = {r.line_no: r.reason for r in tax.unclassified_products(tax.taxonomy_levels(tax.read_taxonomy(lines))).collect()}
    assert reasons == {0: "no_subclass", 1: "empty_product", 2: "no_path", 3: "no_class", 5: "no_subclass", 6: "no_class"}


def test_repeated_lines_count_once_and_conflicts_are_removed(spark):
    lines = fixtures.taxonomy_lines(
        spark,
        [
            "milk, Dairy/Milk",
            "milk ,Dairy/Milk/Whole",
            "cheese, Dairy/Cheese",
            "cheese, Dairy/Hard",
            "beer, Drinks/Beer",
            "ale, Pub/Beer",
            "cola, Drinks/Soft",
        ],
    )
    validated = tax.parse_taxonomy(lines)
    assert sorted(r.product for r in validated.products.collect()) == ["cola", "milk"]
    reasons = {(r.product, r.subclass): r.reason for r in validated.conflicts.collect()}
    assert reasons == {
        ("cheese", "Cheese"): "product_conflict",
        ("cheese", "Hard"): "product_conflict",
        ("beer", "Beer"): "subclass_conflict",
        ("ale", "Beer"): "subclass_conflict",
    }


def test_web_orders_drop_cancelled_and_copies(spark):
    rows = [
        (10, 1, fixtures.T0, "delivered", [" milk", "", "\tbeer "]),
        (10, 1, fixtures.T0, "delivered", [" milk", "", "\tbeer "]),
        (11, 1, fixtures.T0, "cancelled", ["milk"]),
        (12, 2, fixtures.T0, "substituted", []),
    ]
    baskets = feeds.all_baskets(fixtures.basket_lines(spark, []), fixtures.web_orders(spark, rows))
    got = {r.basket_id: r.items for r in baskets.collect()}
    assert got == {10: ["milk", "beer"], 12: []}


def test_line_numbers_do_not_depend_on_splits(spark, scratch):
    data = [(i, i % 5, 1, fixtures.T0, fixtures.T0, f"item{i}") for i in range(500)]
    df = spark.createDataFrame(
        data, "basket_id long, customer_id long, store_id int, checkout_ts timestamp, received_ts timestamp, line string"
    )
    df.coalesce(1).write.parquet(f"{scratch}/one")
    df.repartition(3).write.parquet(f"{scratch}/three")
    expected = [(i, f"item{i}") for i in range(500)]
    one = spark.read.parquet(f"{scratch}/one")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = feeds.basket_ids(feeds.positioned_rows(one, "line", "basket_id")).orderBy("line_index").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_index, r.line) for r in got] == expected
    three = spark.read.parquet(f"{scratch}/three")
    indexes = [r.line_index for r in feeds.basket_ids(feeds.positioned_rows(three, "line", "basket_id")).collect()]
    assert sorted(indexes) == list(range(500))
