"""Schema definitions for the library's input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``columns`` as nullable fields."""
    base_fields = [
        field for base_schema in base_schemas for field in base_schema.fields
    ]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


VELOCITY = "cart_add_velocity_mean"
DENSITY = "context_switch_density_mean"
VOLATILITY = "session_interval_volatility_30d"
MIDNIGHT_RATIO = "midnight_purchase_ratio"
CANCEL_RETURN_RATE = "cancel_return_rate_30d"
BURNOUT_RATIO = "first_day_burnout_ratio"
TENURE = "tenure_days"
CHURNED = "is_churned"
CHANNEL = "acquisition_channel"

BEHAVIOUR_FEATURES = (VELOCITY, DENSITY, VOLATILITY)
PURCHASE_FEATURES = (MIDNIGHT_RATIO, CANCEL_RETURN_RATE, BURNOUT_RATIO)
FEATURES = BEHAVIOUR_FEATURES + PURCHASE_FEATURES
NUMERIC_PREDICTORS = ("age", *FEATURES)
CATEGORICAL_PREDICTORS = ("gender", CHANNEL)

# Sentinel velocity used in the mart for customers with no direct product-to-cart transition.
MISSING_VELOCITY = 999.0

SHOP_USERS = schema(
    id=BIGINT,
    age=BIGINT,
    gender=STRING,
    traffic_source=STRING,
    created_at=TIMESTAMP_NTZ,
)

ORDER_ITEMS = schema(
    id=BIGINT,
    order_id=BIGINT,
    user_id=BIGINT,
    product_id=BIGINT,
    status=STRING,
    sale_price=DOUBLE,
    created_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

WEB_EVENTS = schema(
    id=BIGINT,
    user_id=BIGINT,
    session_id=STRING,
    sequence_number=BIGINT,
    event_type=STRING,
    uri=STRING,
    created_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

MART = schema(
    user_id=BIGINT,
    age=BIGINT,
    gender=STRING,
    acquisition_channel=STRING,
    **dict.fromkeys(FEATURES, DOUBLE),
    tenure_days=BIGINT,
    is_churned=BIGINT,
)

MART_UPDATES = schema(
    schema(update_id=BIGINT),
    MART,
    published_at=TIMESTAMP_NTZ,
    received_at=TIMESTAMP_NTZ,
)

MART_CSV_LINES = schema(
    line_id=BIGINT, file_name=STRING, line_no=BIGINT, line_text=STRING
)

ALERTS = schema(MART, predicted_risk_score=DOUBLE, alert_level=STRING)

MODEL_NODES = schema(
    tree_no=INT,
    node_no=INT,
    is_leaf=BOOLEAN,
    feature=STRING,
    threshold=DOUBLE,
    missing_left=BOOLEAN,
    leaf_value=DOUBLE,
)

MAP_SELECTIONS = schema(
    selection_id=BIGINT,
    velocity_min=DOUBLE,
    velocity_max=DOUBLE,
    density_min=DOUBLE,
    density_max=DOUBLE,
)

SOURCE_TABLES = {
    "shop_users": SHOP_USERS,
    "order_items": ORDER_ITEMS,
    "web_events": WEB_EVENTS,
    "mart_extract": MART,
    "mart_updates": MART_UPDATES,
    "mart_csv_lines": MART_CSV_LINES,
    "model_nodes": MODEL_NODES,
    "map_selections": MAP_SELECTIONS,
}
