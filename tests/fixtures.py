"""A small hand-made shop, invented for the tests, with rows on every boundary.

Reporting time 2025-03-19 12:00:00, a Wednesday: this week is
[2025-03-10, 2025-03-17) and last week [2025-03-03, 2025-03-10).
Member 1 turns 20 on the reporting day and member 2 the day after; member 3
has no birth date; member 4 turns 60 on the day; member 5 has an unmapped
gender; member 6 never buys.  Product 12 has no category and product 99 is
not in the catalogue.  The first view shares its instant with a sale, which
doubles that sale in the attributed metrics.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from storemetrics.model import Tables

AS_OF = dt.datetime(2025, 3, 19, 12, 0, 0)

MEMBERS_SCHEMA = "customer_id bigint, gender string, birth date, registered_at timestamp_ntz"
PRODUCTS_SCHEMA = "product_id bigint, category string"
PURCHASES_SCHEMA = "customer_id bigint, product_id bigint, transaction_at timestamp_ntz, total decimal(18,2)"
ACTIONS_SCHEMA = (
    "customer_id bigint, product_id bigint, action_type string, action_at timestamp_ntz, referrer string"
)
PROMOTIONS_SCHEMA = "promotion_id bigint, published_at timestamp_ntz"


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


MEMBERS = [
    (1, "F", d("2005-03-19"), ts("2023-12-31 23:59:59")),
    (2, "M", d("2005-03-20"), ts("2024-01-01 00:00:00")),
    (3, "F", None, ts("2024-01-15 08:00:00")),
    (4, "M", d("1965-03-19"), ts("2025-02-01 08:00:00")),
    (5, "U", d("1990-06-01"), ts("2025-03-01 08:00:00")),
    (6, "F", d("1980-02-29"), ts("2025-03-18 08:00:00")),
]
PRODUCTS = [(10, "food"), (11, "toy"), (12, None), (13, "care")]
PURCHASES = [
    (1, 10, ts("2025-03-10 00:00:00"), Decimal("100.00")),
    (1, 10, ts("2025-03-12 09:00:00"), Decimal("50.00")),
    (2, 11, ts("2025-03-16 23:59:59"), Decimal("30.00")),
    (3, 10, ts("2025-03-11 10:00:00"), Decimal("20.00")),
    (4, 13, ts("2025-03-09 23:59:59"), Decimal("40.00")),
    (5, 12, ts("2025-03-13 08:00:00"), Decimal("10.00")),
    (4, 99, ts("2025-03-17 00:00:00"), Decimal("5.00")),
    (2, 11, ts("2025-01-01 00:00:00"), Decimal("45.00")),
    (1, 10, ts("2024-03-05 12:00:00"), Decimal("80.00")),
    (2, 12, ts("2024-12-31 23:59:59"), Decimal("20.00")),
]
ACTIONS = [
    (1, 10, "purchase", ts("2025-03-10 00:00:00"), "direct"),
    (1, 10, "purchase", ts("2025-03-12 09:00:00"), "email"),
    (2, 11, "purchase", ts("2025-03-16 23:59:59"), "direct"),
    (3, 10, "purchase", ts("2025-03-11 10:00:00"), "direct"),
    (4, 13, "purchase", ts("2025-03-09 23:59:59"), "unknown"),
    (5, 12, "purchase", ts("2025-03-13 08:00:00"), "email"),
    (4, 99, "purchase", ts("2025-03-17 00:00:00"), "kiosk"),
    (2, 11, "purchase", ts("2025-01-01 00:00:00"), None),
    (1, 10, "purchase", ts("2024-03-05 12:00:00"), "direct"),
    (2, 12, "purchase", ts("2024-12-31 23:59:59"), "paid_ads"),
    (1, 10, "view", ts("2025-03-10 00:00:00"), "direct"),
    (6, 11, "view", ts("2025-03-14 15:00:00"), "referral"),
    (6, 11, "add_to_cart", ts("2025-03-14 15:05:00"), "referral"),
    (6, 10, "view", ts("2025-03-18 20:00:00"), "social_media"),
]
PROMOTIONS = [
    (1, ts("2025-03-02 23:59:59")),
    (2, ts("2025-03-03 00:00:00")),
    (3, ts("2025-03-10 00:00:00")),
    (4, ts("2025-03-17 00:00:00")),
]


def make_tables(
    spark: SparkSession,
    members=MEMBERS,
    products=PRODUCTS,
    purchases=PURCHASES,
    actions=ACTIONS,
    promotions=PROMOTIONS,
) -> Tables:
    return Tables(
        members=spark.createDataFrame(list(members), MEMBERS_SCHEMA),
        products=spark.createDataFrame(list(products), PRODUCTS_SCHEMA),
        purchases=spark.createDataFrame(list(purchases), PURCHASES_SCHEMA),
        member_actions=spark.createDataFrame(list(actions), ACTIONS_SCHEMA),
        promotions=spark.createDataFrame(list(promotions), PROMOTIONS_SCHEMA),
    )


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]
