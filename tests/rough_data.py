"""The smallest sample tables with added edge cases, nulls, duplicates and skew. All modifications are synthetic."""

import random
from datetime import datetime, timedelta

from tests.support import CUSTOMER, PRODUCT, order, make_request_body, read_sample_rows

NON_NULL_COLUMNS = (
    "order_id",
    "order_placed_at",
    "customer_id",
    "sku",
    "source",
    "returned",
)

EDGE_CASE_ORDERS = [
    {"order_placed_at": datetime(2025, 9, 30, 23, 59)},
    {"order_placed_at": datetime(2025, 10, 1, 0, 0), "order_value_inr": 360012.5},
    {
        "order_placed_at": datetime(2025, 10, 31, 23, 59),
        "order_value_inr": 360013.5,
        "qty": 3,
    },
    {"order_placed_at": datetime(2025, 11, 1, 0, 0)},
    {"order_placed_at": datetime(2026, 3, 8, 2, 30)},
    {"order_placed_at": datetime(2026, 4, 1, 0, 0)},
    {"order_placed_at": datetime(2026, 7, 1, 0, 0)},
    {"order_placed_at": datetime(2023, 12, 31, 23, 59)},
    {"order_placed_at": datetime(2022, 12, 31, 12, 0)},
    *(
        {"discount_pct": discount}
        for discount in (-1.0, -0.5, 5.0, 15.0, 50.0, 100.0, 100.5)
    ),
    *(
        {"delivery_pincode": code}
        for code in ("000000", "\t000000\N{NO-BREAK SPACE}", "", None)
    ),
    *({"is_gift": flag} for flag in ("true", "\N{EM SPACE}y", "1", "")),
    {"qty": 0},
    {"customer_prior_orders": -5},
    {"customer_prior_returns": -1},
    {"customer_prior_returns": 9},
    {"payment_mode": " cod", "sales_channel": "it's {new}"},
    {"payment_mode": ""},
    {"delivery_note": "Don't 'quote' CAFÉ ref_7 " * 40},
    {"customer_id": "c1", "sku": "P1 "},
    # Exceed the maximum number of categories for an inline lookup.
    *({"sales_channel": f"kiosk {i}", "returned": i % 2} for i in range(70)),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Return the modified sample tables, keyed by table name."""
    rng = random.Random(1)

    def inject_nulls(rows: list[dict], excluded_columns: tuple[str, ...]) -> list[dict]:
        return [
            {
                column: (
                    value if column in excluded_columns or rng.random() > 0.01 else None
                )
                for column, value in row.items()
            }
            for row in rows
        ]

    edge_case_orders = [
        order(order_id=f"ODD{i}", **overrides)
        for i, overrides in enumerate(EDGE_CASE_ORDERS)
    ]
    labelled_orders = (
        inject_nulls(read_sample_rows("labelled_orders"), NON_NULL_COLUMNS)
        + edge_case_orders
        + _make_skewed_orders(rng)
    )
    rng.shuffle(labelled_orders)
    past_scores = read_sample_rows("past_scores")
    return {
        "labelled_orders": labelled_orders,
        "unlabelled_orders": inject_nulls(
            read_sample_rows("unlabelled_orders"), NON_NULL_COLUMNS
        )
        + edge_case_orders,
        "customer_accounts": [
            *inject_nulls(read_sample_rows("customer_accounts"), ("customer_id",)),
            CUSTOMER,
        ],
        "product_catalog": [
            *inject_nulls(read_sample_rows("product_catalog"), ("sku",)),
            PRODUCT,
        ],
        "past_scores": past_scores
        + [row | {"score": 0.12, "challenger_score": 0.3} for row in past_scores[:400]]
        + past_scores[:1] * 200,
        "current_scores": read_sample_rows("current_scores")
        + [
            {"order_id": "ODD0", "score": score}
            for score in (1.0, 1.0, 0.0, None, float("nan"), float("inf"), -0.1)
        ],
        "scoring_requests": read_sample_rows("scoring_requests")
        + _make_retry_requests(rng),
    }


def _make_skewed_orders(rng: random.Random) -> list[dict]:
    """Build large duplicate groups, plus many same-minute orders for one customer with an accurate running count."""
    same_minute_orders = [
        order(order_id=f"RUSH{i:04d}", customer_id="RUSH", customer_prior_orders=i)
        for i in range(900)
    ]
    feed_duplicates = [
        order(order_id="FEED", source="partner_feed", qty=rng.choice([1, 2, None]))
        for _ in range(600)
    ]
    return (
        same_minute_orders + feed_duplicates + [order(order_id="SAME", returned=1)] * 60
    )


def _make_retry_requests(rng: random.Random) -> list[dict]:
    """Build many amended requests for one order, a few of them invalid, with tied and out-of-order arrival times."""
    return [
        {
            "request_id": 10_000_000 + i,
            "received_at": datetime(2026, 8, 1) + timedelta(hours=rng.randrange(48)),
            "body": make_request_body(order_id="ODD0", qty=rng.randrange(22)),
        }
        for i in range(200)
    ]
