"""Table names and export schemas for the marketplace data."""

ORDERS = "market_orders"
CUSTOMERS = "market_customers"
ITEMS = "order_items"
PAYMENTS = "order_payments"
REVIEWS = "order_reviews"
PRODUCTS = "products"
SELLERS = "sellers"
GEOLOCATION = "geolocation"
ORDER_UPDATES = "order_updates"

ARCHIVE_TABLES = (
    ORDERS,
    CUSTOMERS,
    ITEMS,
    PAYMENTS,
    REVIEWS,
    PRODUCTS,
    SELLERS,
    GEOLOCATION,
)

PURCHASED = "order_purchase_timestamp"
APPROVED = "order_approved_at"
SHIPPED = "order_delivered_carrier_date"
DELIVERED = "order_delivered_customer_date"
PROMISED = "order_estimated_delivery_date"

# Join and grouping keys. If parsed as numbers, "007" would equal "7" and long IDs would lose precision.
KEY_COLUMNS = (
    "order_id",
    "customer_id",
    "customer_unique_id",
    "product_id",
    "seller_id",
    "review_id",
    "product_category_name",
)

# Review scores range from 1 to 5. Scores at or below this threshold count as bad.
BAD_SCORE = 2

_ORDER_COLUMNS = dict.fromkeys(
    (
        "order_id",
        "customer_id",
        "order_status",
        PURCHASED,
        APPROVED,
        SHIPPED,
        DELIVERED,
        PROMISED,
    ),
    "string",
)

# Timestamps are exported as strings and may be invalid; only the change feed's exported_at has a timestamp type.
EXPORTED_COLUMNS = {
    ORDERS: _ORDER_COLUMNS,
    CUSTOMERS: dict.fromkeys(
        (
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ),
        "string",
    ),
    ITEMS: {
        "order_id": "string",
        "order_item_id": "bigint",
        "product_id": "string",
        "seller_id": "string",
        "shipping_limit_date": "string",
        "price": "double",
        "freight_value": "double",
    },
    PAYMENTS: {
        "order_id": "string",
        "payment_sequential": "bigint",
        "payment_type": "string",
        "payment_installments": "bigint",
        "payment_value": "double",
    },
    REVIEWS: {
        "review_id": "string",
        "order_id": "string",
        "review_score": "bigint",
        "review_comment_title": "string",
        "review_comment_message": "string",
        "review_creation_date": "string",
        "review_answer_timestamp": "string",
    },
    PRODUCTS: {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_length": "bigint",
        "product_description_length": "bigint",
        "product_photos_qty": "bigint",
        "product_weight_g": "bigint",
        "product_length_cm": "bigint",
        "product_height_cm": "bigint",
        "product_width_cm": "bigint",
    },
    SELLERS: dict.fromkeys(
        ("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"), "string"
    ),
    GEOLOCATION: {
        "geolocation_zip_code_prefix": "string",
        "geolocation_lat": "double",
        "geolocation_lng": "double",
        "geolocation_city": "string",
        "geolocation_state": "string",
    },
    ORDER_UPDATES: {
        "change_id": "bigint",
        "exported_at": "timestamp_ntz",
        **_ORDER_COLUMNS,
    },
}


def export_schema(table: str) -> str:
    """Return the table's export schema as a DDL string."""
    return ", ".join(
        f"{name} {dtype}" for name, dtype in EXPORTED_COLUMNS[table].items()
    )
