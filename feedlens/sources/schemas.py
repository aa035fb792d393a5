"""Declared schemas of the input tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

ATTRIBUTES = ("gender", "age", "os", "country", "source")
FEED_MEASURES = ("views", "likes")
MESSAGE_MEASURES = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
MEASURES = (*FEED_MEASURES, *MESSAGE_MEASURES)

# The feed log has no event ID, so these columns form the deduplication key.
EVENT_KEY = ("time", "user_id", "post_id", "action")

# Known categorical values logged by the app.
ACTIONS = ("view", "like")
OPERATING_SYSTEMS = ("Android", "iOS")
ACQUISITION_SOURCES = ("organic", "ads")

# Alternative column names found in stored tables and text headers.
_ALIASES = {"receiver_id": ("reciever_id",)}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing or has the wrong type."""


def get_name_variants(column: str) -> tuple[str, ...]:
    return column, *_ALIASES.get(column, ())


def build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


_ATTRIBUTE_TYPES = {
    "gender": IntegerType(),
    "age": IntegerType(),
    "os": StringType(),
    "country": StringType(),
    "source": StringType(),
}

FEED_EVENT_SCHEMA = build_schema(
    time=TimestampType(),
    user_id=LongType(),
    post_id=LongType(),
    action=StringType(),
    exp_group=IntegerType(),
    **_ATTRIBUTE_TYPES,
)
MESSAGE_EVENT_SCHEMA = build_schema(
    time=TimestampType(), user_id=LongType(), receiver_id=LongType(), **_ATTRIBUTE_TYPES
)
SLICES_SCHEMA = build_schema(
    event_date=DateType(),
    **dict.fromkeys(MEASURES, LongType()),
    dimension=StringType(),
    dimension_value=StringType(),
)
_INGESTED_AT_FIELD = StructField("ingested_at", TimestampType())
_EXTRACTS_SCHEMA = build_schema(
    extract_id=LongType(), fetched_at=TimestampType(), body=StringType()
)

TABLE_SCHEMAS = {
    "feed_actions": StructType([*FEED_EVENT_SCHEMA, _INGESTED_AT_FIELD]),
    "message_actions": StructType([*MESSAGE_EVENT_SCHEMA, _INGESTED_AT_FIELD]),
    "feed_extracts": _EXTRACTS_SCHEMA,
    "message_extracts": _EXTRACTS_SCHEMA,
    "experiments": build_schema(
        experiment_id=LongType(),
        title=StringType(),
        kind=StringType(),
        start_date=DateType(),
        end_date=DateType(),
        group_a=IntegerType(),
        group_b=IntegerType(),
    ),
    "job_runs": build_schema(
        run_id=LongType(),
        job=StringType(),
        scheduled_at=TimestampType(),
        attempt=IntegerType(),
        started_at=TimestampType(),
        outcome=StringType(),
        channel=StringType(),
    ),
    "slice_history": SLICES_SCHEMA,
}


def check_schema(actual: StructType, expected: StructType, dataset_name: str) -> None:
    """Raise :class:`SchemaMismatch` listing any columns that are missing or mistyped.

    Extra columns and column aliases are allowed. Timestamps without a time zone are treated as UTC.
    """
    types = {
        field.name: (
            TimestampType() if field.dataType == TimestampNTZType() else field.dataType
        )
        for field in actual
    }
    for name, aliases in _ALIASES.items():
        types = {name: types[alias] for alias in aliases if alias in types} | types
    errors = [
        (
            f"{field.name} is {types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in types
            else f"{field.name} is missing"
        )
        for field in expected
        if types.get(field.name) != field.dataType
    ]
    if errors:
        raise SchemaMismatch(f"{dataset_name}: {'; '.join(errors)}")
