"""Source table schemas and the accepted values of their categorical columns."""

TEXT = "string"
INTEGER = "bigint"
NUMBER = "double"
TIME = "timestamp_ntz"
BOOLEAN = "boolean"

# Schemas of the shop's exports, in load order. The misspelling "lenght" comes from the source system.
RAW_SCHEMAS = {
    "orders": {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    "customers": {
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    "products": {
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": NUMBER,
        "product_description_lenght": NUMBER,
        "product_photos_qty": NUMBER,
        "product_weight_g": NUMBER,
        "product_length_cm": NUMBER,
        "product_height_cm": NUMBER,
        "product_width_cm": NUMBER,
    },
    "order_items": {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": NUMBER,
        "freight_value": NUMBER,
    },
    "order_payments": {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": NUMBER,
    },
}

# Each CDC record has these metadata columns, followed by the full after-image of the changed row.
_UPDATE_METADATA_SCHEMA = {"update_id": INTEGER, "changed_at": TIME, "sent_at": TIME}

# All tables in an input directory: the raw tables, three CDC feeds, the archive of exported CSV records,
# and the raw tables of the outlet storefront, which uses numeric IDs.
INPUT_SCHEMAS = {
    **{f"raw_{name}": columns for name, columns in RAW_SCHEMAS.items()},
    "order_updates": _UPDATE_METADATA_SCHEMA | RAW_SCHEMAS["orders"],
    "customer_updates": _UPDATE_METADATA_SCHEMA | RAW_SCHEMAS["customers"],
    "past_customer_updates": _UPDATE_METADATA_SCHEMA | RAW_SCHEMAS["customers"],
    "export_records": {
        "record_id": INTEGER,
        "export_date": "date",
        "table_name": TEXT,
        "header_line": TEXT,
        "record_text": TEXT,
    },
    **{
        f"outlet_{name}": {
            column: INTEGER if column.endswith("_id") else data_type
            for column, data_type in columns.items()
        }
        for name, columns in RAW_SCHEMAS.items()
        if name != "products"
    },
}

# Monetary columns, with at most two decimal places.
MONEY_COLUMNS = ("price", "freight_value", "payment_value")

# The valid values of order_status and payment_type.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "processing",
    "created",
    "approved",
    "invoiced",
)
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# The default for products with no category.
UNKNOWN_CATEGORY = "unknown"
