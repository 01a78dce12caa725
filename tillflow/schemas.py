"""Schemas for topics, dimensions, warehouse tables and raw JSON payloads."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# Every topic record starts with its offset in the topic and the time the broker received it.
POSITION_FIELDS = dict(seq=LONG, arrived_at=TIMESTAMP)

DEVICE_FIELDS = dict(
    mid=STRING,
    user_id=STRING,
    province_id=STRING,
    channel=STRING,
    is_new=STRING,
    model=STRING,
    operate_system=STRING,
    version_code=STRING,
)
PAGE_FIELDS = dict(
    page_id=STRING,
    last_page_id=STRING,
    page_item=STRING,
    page_item_type=STRING,
    during_time=LONG,
)
VIEW_FIELDS = dict(**DEVICE_FIELDS, **PAGE_FIELDS, ts=LONG)

# "feight" matches the source database's misspelling of "freight".
HEADER_FIELDS = dict(
    id=LONG,
    user_id=LONG,
    province_id=LONG,
    order_status=STRING,
    total_amount=DOUBLE,
    activity_reduce_amount=DOUBLE,
    coupon_reduce_amount=DOUBLE,
    original_total_amount=DOUBLE,
    feight_fee=DOUBLE,
    feight_fee_reduce=DOUBLE,
    create_time=STRING,
    operate_time=STRING,
    expire_time=STRING,
    refundable_time=STRING,
)
LINE_FIELDS = dict(
    id=LONG,
    order_id=LONG,
    sku_id=LONG,
    sku_name=STRING,
    sku_num=LONG,
    order_price=DOUBLE,
    split_total_amount=DOUBLE,
    split_activity_amount=DOUBLE,
    split_coupon_amount=DOUBLE,
    create_time=STRING,
)
USER_FIELDS = dict(id=LONG, gender=STRING, birthday=STRING, create_time=STRING)
PROVINCE_FIELDS = dict(
    id=LONG, name=STRING, iso_code=STRING, area_code=STRING, iso_3166_2=STRING
)

RAW_TOPIC = build_struct(**POSITION_FIELDS, partition_id=LONG, payload=STRING)
PAGE_LOG = build_struct(**POSITION_FIELDS, **VIEW_FIELDS)
ORDER_INFO = build_struct(**POSITION_FIELDS, **HEADER_FIELDS)
ORDER_DETAIL = build_struct(**POSITION_FIELDS, **LINE_FIELDS)
USER_INFO = build_struct(**USER_FIELDS)
SKU_INFO = build_struct(id=LONG, spu_name=STRING, brand=STRING, category=STRING)
BASE_PROVINCE = build_struct(**PROVINCE_FIELDS)
ROUTE_CONFIG = build_struct(
    table_name=STRING, kind=STRING, added_at=TIMESTAMP, removed_at=TIMESTAMP
)
SAVED_OFFSETS = build_struct(
    topic=STRING, group_id=STRING, partition_id=LONG, next_seq=LONG
)
QUARANTINE_REPAIRS = build_struct(
    **POSITION_FIELDS, topic=STRING, record_seq=LONG, payload=STRING
)

INPUT_SCHEMAS = {
    "app_log": RAW_TOPIC,
    "db_changes": RAW_TOPIC,
    "page_log": PAGE_LOG,
    "order_info": ORDER_INFO,
    "order_detail": ORDER_DETAIL,
    "user_info": USER_INFO,
    "sku_info": SKU_INFO,
    "base_province": BASE_PROVINCE,
    "route_config": ROUTE_CONFIG,
    "saved_offsets": SAVED_OFFSETS,
    "order_corrections": RAW_TOPIC,
    "quarantine_repairs": QUARANTINE_REPAIRS,
}

# Raw app behaviour log record. `err` has no fixed schema, so it is kept as a JSON string.
# Older app versions send `item_tyep` for an action's item type and `query` for a display's type.
APP_LOG_JSON = build_struct(
    common=build_struct(
        mid=STRING,
        uid=STRING,
        ar=STRING,
        ch=STRING,
        is_new=STRING,
        md=STRING,
        os=STRING,
        vc=STRING,
    ),
    ts=LONG,
    err=STRING,
    page=build_struct(
        page_id=STRING,
        last_page_id=STRING,
        item=STRING,
        item_type=STRING,
        during_time=LONG,
    ),
    actions=ArrayType(
        build_struct(
            action_id=STRING, item=STRING, item_type=STRING, item_tyep=STRING, ts=LONG
        )
    ),
    displays=ArrayType(
        build_struct(
            display_type=STRING,
            query=STRING,
            item=STRING,
            item_type=STRING,
            order=LONG,
            pos_id=LONG,
        )
    ),
    start=build_struct(
        entry=STRING,
        loading_time=LONG,
        open_ad_id=LONG,
        open_ad_ms=LONG,
        open_ad_skip_ms=LONG,
        ts=LONG,
    ),
)
ERROR_JSON = build_struct(error_code=LONG, msg=STRING)

# Database change (CDC) event. The schema of `data` varies by table, so it is kept as a JSON string.
CHANGE_JSON = build_struct(table=STRING, type=STRING, ts=LONG, data=STRING)

ERROR_LOG = build_struct(
    seq=LONG, mid=STRING, ts=LONG, error_code=LONG, msg=STRING, err=STRING
)
ACTION_LOG = build_struct(
    seq=LONG,
    position=INT,
    **DEVICE_FIELDS,
    **PAGE_FIELDS,
    action_id=STRING,
    action_item=STRING,
    action_item_type=STRING,
    ts=LONG,
)
DISPLAY_LOG = build_struct(
    seq=LONG,
    position=INT,
    **DEVICE_FIELDS,
    **PAGE_FIELDS,
    display_type=STRING,
    display_item=STRING,
    display_item_type=STRING,
    display_order=LONG,
    display_pos_id=LONG,
    ts=LONG,
)
START_LOG = build_struct(
    seq=LONG,
    **DEVICE_FIELDS,
    entry=STRING,
    open_ad_id=LONG,
    loading_time_ms=LONG,
    open_ad_ms=LONG,
    open_ad_skip_ms=LONG,
    ts=LONG,
)

DAILY_ACTIVE = build_struct(
    dt=DATE,
    hr=STRING,
    **DEVICE_FIELDS,
    page_id=STRING,
    page_item=STRING,
    page_item_type=STRING,
    during_time=LONG,
    ts=LONG,
    user_gender=STRING,
    user_age=INT,
    province_name=STRING,
    province_iso_code=STRING,
    province_3166_2=STRING,
    province_area_code=STRING,
)

ORDER_WIDE = build_struct(
    detail_id=LONG,
    order_id=LONG,
    sku_id=LONG,
    order_price=DOUBLE,
    sku_num=LONG,
    sku_name=STRING,
    split_total_amount=DOUBLE,
    split_activity_amount=DOUBLE,
    split_coupon_amount=DOUBLE,
    province_id=LONG,
    order_status=STRING,
    user_id=LONG,
    total_amount=DOUBLE,
    activity_reduce_amount=DOUBLE,
    coupon_reduce_amount=DOUBLE,
    original_total_amount=DOUBLE,
    feight_fee=DOUBLE,
    feight_fee_reduce=DOUBLE,
    expire_time=STRING,
    refundable_time=STRING,
    create_time=STRING,
    operate_time=STRING,
    create_date=DATE,
    create_hour=STRING,
    province_name=STRING,
    province_area_code=STRING,
    province_3166_2_code=STRING,
    province_iso_code=STRING,
    user_age=INT,
    user_gender=STRING,
)


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of `schema` with `fields` appended."""
    return StructType(schema.fields + build_struct(**fields).fields)


def drop_position_fields(topic_schema: StructType) -> StructType:
    """Return the topic schema without the fields in POSITION_FIELDS."""
    return StructType(
        [field for field in topic_schema if field.name not in POSITION_FIELDS]
    )
