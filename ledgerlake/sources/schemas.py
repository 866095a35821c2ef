"""Fixed schemas of the raw feeds and of the layer tables.

Feeds are read under these schemas, never inferred, so that a malformed value
becomes NULL instead of changing a column's type.  Layer schemas are used to
read written tables back, which keeps an empty partitioned table readable.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# The raw payment feed: nine columns of the feed itself plus its arrival time.
RAW_TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("account_id", StringType()),
    ("merchant_category", StringType()),
    ("transaction_ts", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("channel", StringType()),
    ("status", StringType()),
    ("received_at", TimestampType()),
)

# The raw customer profile feed; several versions per customer.
RAW_CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("city", StringType()),
    ("risk_segment", StringType()),
    ("risk_score", DoubleType()),
    ("profile_updated_at", TimestampType()),
)

ACCOUNTS = _schema(
    ("account_id", StringType()),
    ("customer_id", StringType()),
    ("account_type", StringType()),
    ("opened_date", DateType()),
    ("region", StringType()),
)

MERCHANT_CATEGORIES = _schema(
    ("merchant_category", StringType()),
    ("category_group", StringType()),
    ("risk_weight", DoubleType()),
)

RISK_SCORES = _schema(
    ("customer_id", StringType()),
    ("score_date", DateType()),
    ("risk_score", IntegerType()),
    ("risk_segment", StringType()),
)

MODEL_FRAME = _schema(("y", DoubleType()), ("x1", DoubleType()), ("x2", DoubleType()))

# Columns the bronze layer must carry for the schema quality check: the nine
# raw feed columns and the derived event date.
EXPECTED_BRONZE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "account_id",
    "merchant_category",
    "transaction_ts",
    "event_date",
    "amount",
    "currency",
    "channel",
    "status",
]

BRONZE = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("account_id", StringType()),
    ("merchant_category", StringType()),
    ("transaction_ts", TimestampType()),
    ("event_date", DateType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("channel", StringType()),
    ("status", StringType()),
    ("received_at", TimestampType()),
    ("ingested_at", TimestampType()),
    ("source_system", StringType()),
)

_BRONZE_FIELDS = {f.name: f for f in BRONZE.fields}

# Silver and rejected rows lead with the customer id, the key they were
# matched on, followed by the remaining bronze columns.
_CUSTOMER_FIRST = ["customer_id"] + [f.name for f in BRONZE.fields if f.name != "customer_id"]

SILVER = StructType(
    [_BRONZE_FIELDS[n] for n in _CUSTOMER_FIRST]
    + [StructField("amount_band", StringType(), True), StructField("is_high_value", BooleanType(), True)]
)

REJECTED = StructType(
    [_BRONZE_FIELDS[n] for n in _CUSTOMER_FIRST] + [StructField("reject_reason", StringType(), True)]
)

MONITORING_FEATURES = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("event_date", DateType()),
    ("merchant_category", StringType()),
    ("amount", DoubleType()),
    ("currency", StringType()),
    ("channel", StringType()),
    ("high_value_flag", IntegerType()),
    ("card_channel_flag", IntegerType()),
)

PROFILE_HISTORY = _schema(
    ("customer_sk", LongType()),
    ("customer_id", StringType()),
    ("customer_name", StringType()),
    ("risk_segment", StringType()),
    ("city", StringType()),
    ("risk_score", DoubleType()),
    ("valid_from", DateType()),
    ("valid_to", DateType()),
    ("is_current", BooleanType()),
    ("record_hash", StringType()),
)

CUSTOMER_RISK_SUMMARY = _schema(
    ("month", DateType()),
    ("risk_segment", StringType()),
    ("city", StringType()),
    ("active_customers", LongType()),
    ("transaction_count", LongType()),
    ("total_amount", DoubleType()),
    ("avg_transaction_amount", DoubleType()),
    ("high_value_transactions", LongType()),
)

MONTHLY_REVENUE_SUMMARY = _schema(
    ("month", DateType()),
    ("currency", StringType()),
    ("merchant_category", StringType()),
    ("transaction_count", LongType()),
    ("total_amount", DoubleType()),
    ("avg_amount", DoubleType()),
)


def column_names(schema: StructType) -> list[str]:
    return [f.name for f in schema.fields]
