"""Order schemas for the landing, staging and production layers."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from orderlens.errors import SchemaError

KEY_COLUMNS = ("order_id", "customer_id")
DATE_COLUMNS = ("order_date", "ship_date")
PRODUCT_COLUMNS = ("product_id", "product_category", "product_name")
PRICE_COLUMNS = ("unit_price", "total_price")
DETAIL_COLUMNS = (
    *DATE_COLUMNS,
    *PRODUCT_COLUMNS,
    "quantity",
    *PRICE_COLUMNS,
    "discount_code",
    "payment_method",
    "city",
    "zip_code",
    "order_status",
)
ORDER_COLUMNS = (*KEY_COLUMNS, *DETAIL_COLUMNS)

# Expected maximum length of an exported value. Longer values are reported, never truncated.
TEXT_WIDTH = 200

PRICE_TYPE = DecimalType(10, 2)
REVENUE_TYPE = DecimalType(20, 2)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_ORDER_TYPES = dict.fromkeys(ORDER_COLUMNS, StringType())
CLEAN_ORDER_TYPES = {
    **RAW_ORDER_TYPES,
    **dict.fromkeys(DATE_COLUMNS, DateType()),
    **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
    "quantity": IntegerType(),
}

LANDING_SCHEMA = build_schema(**RAW_ORDER_TYPES)
STAGING_SCHEMA = build_schema(**RAW_ORDER_TYPES, loaded_at=TimestampNTZType())
STAGING_WITH_FILE_SCHEMA = build_schema(
    file_name=StringType(), **RAW_ORDER_TYPES, loaded_at=TimestampNTZType()
)
PRODUCTION_SCHEMA = build_schema(
    id=LongType(), **CLEAN_ORDER_TYPES, created_at=TimestampNTZType()
)
BAD_LINES_SCHEMA = build_schema(file_name=StringType(), bad_line=StringType())
CITY_ZIPS_SCHEMA = build_schema(city=StringType(), zip_code=StringType())
CITY_RULES_SCHEMA = build_schema(
    rule_id=LongType(),
    **dict.fromkeys(
        ("batch", "range_from", "range_to", "pattern", "city"), StringType()
    ),
)


def require_schema(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has the expected column names, order and types."""
    actual = _describe_fields(df.schema)
    expected = _describe_fields(expected_schema)
    if actual == expected:
        return
    errors = [f"missing {column}" for column in expected if column not in actual]
    errors += [f"unexpected {column}" for column in actual if column not in expected]
    raise SchemaError(
        f"{table_name}: {'; '.join(errors) or 'columns are out of order'}"
    )


def _describe_fields(schema: StructType) -> list[str]:
    return [f"{field.name} {field.dataType.simpleString()}" for field in schema]
