"""Small hand-made inputs with known results (all content is made up for the tests)."""

from datetime import datetime

TAXONOMY = [
    "milk, Dairy/Milk",
    "cream, Dairy/Milk",
    "cheddar, Dairy/Cheese",
    "yogurt, Dairy/Yogurt/Plain",
    "rolls/buns, Bakery/Rolls",
    "rye bread, Bakery/Bread",
    "beer, Drinks/Beer",
    "soda, Drinks/Soft",
    "dog food, Pet/Dog",
    "newspapers, ?",
    "pot plants, Flowers",
]

BASKETS = [
    (0, 1, "milk, cream, rolls/buns"),
    (1, 1, "milk, milk, newspapers"),
    (2, 2, "cheddar, rye bread, beer"),
    (3, 2, "beer, soda"),
    (4, 3, "milk, rolls/buns, yogurt"),
    (5, 3, "newspapers, pot plants"),
    (6, 4, "beer, mystery"),
    (7, 4, "beer, soda"),
    (8, 5, "newspapers"),
]

# Expected lists at support 0.25 / confidence 0.8 on both levels, default caps.
EXPECTED = {
    1: [("cheddar", 0.436728), ("yogurt", 0.436728), ("rye bread", 0.235393), ("beer", 0.0), ("soda", 0.0), ("dog food", None)],
    2: [("yogurt", 0.389536), ("cream", 0.310201), ("rolls/buns", 0.296093), ("dog food", None)],
    3: [("cream", 0.722673), ("cheddar", 0.524254), ("rye bread", 0.214362), ("beer", 0.0), ("soda", 0.0), ("dog food", None)],
    4: [("cheddar", 0.0), ("cream", 0.0), ("rolls/buns", 0.0), ("rye bread", 0.0), ("dog food", None)],
}

EXPECTED_CLASS_CAP_3_CUSTOMER_4 = ["cheddar", "cream", "rolls/buns", "rye bread", "yogurt", "dog food"]

T0 = datetime(2026, 1, 5, 10, 0, 0)


def basket_lines(spark, rows=BASKETS):
    data = [(b, c, 1, T0, T0, line) for b, c, line in rows]
    return spark.createDataFrame(
        data, "basket_id long, customer_id long, store_id int, checkout_ts timestamp, received_ts timestamp, line string"
    )


def taxonomy_lines(spark, lines=TAXONOMY):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")


def web_orders(spark, rows=()):
    return spark.createDataFrame(
        list(rows), "order_id long, customer_id long, placed_ts timestamp, status string, groceries array<string>"
    )
