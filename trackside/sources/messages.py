"""Parse live snapshots that landed as JSON text.

Bodies are parsed once, in the JVM, into Spark's variant type. A variant preserves whether a value
was a string, a number or null, so an invalid field becomes null without invalidating the message.
If an object has duplicate keys, the last value is used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from trackside.functions.feeds import stops_left
from trackside.schemas import (
    BOOLEAN,
    DATE,
    INT,
    LISTED_TRIP,
    RAW_TRIPS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from trackside.session import default_settings

_DUPLICATE_KEY_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

# The accepted format for each type. Spark's casts alone are much more permissive.
_TYPE_PATTERNS = {
    BOOLEAN: r"true|false",
    INT: r"[+-]?[0-9]+",
    DATE: r"[0-9]{4}-[0-9]{2}-[0-9]{2}",
    TIMESTAMP: r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?",
}

_SCALAR_FIELDS = [field for field in LISTED_TRIP if field.name != "stop_time_updates"]

# Trip fields before casting. Stop time updates are only counted, so their content is not copied.
_UNTYPED_TRIP_SCHEMA = build_schema(
    **{field.name: VariantType() for field in _SCALAR_FIELDS},
    stop_time_updates=ArrayType(BOOLEAN),
)


def parse_messages(
    messages_df: DataFrame, trip_type: DataType = _UNTYPED_TRIP_SCHEMA
) -> DataFrame:
    """Add ``feed_id``, ``last_generated``, ``trips`` (an array of ``trip_type``) and ``reason``.

    ``reason`` explains why a message is invalid, and is null for a valid one.
    """
    # The parser stops after the first value and ignores trailing text. Wrapping the body in an
    # array that ends with a sentinel makes such text an error. The sentinel cannot be spoofed,
    # because a body cannot contain its own hash.
    sentinel = F.sha2("body", 256)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), "body", F.lit(',"'), sentinel, F.lit('"]'))
    )
    is_object = F.try_variant_get("wrapped", "$[0]", "struct<>").isNotNull()
    has_sentinel = F.try_variant_get("wrapped", "$[1]", "string").eqNullSafe(sentinel)
    is_complete = F.col("complete")

    def extract_field(name: str, data_type: str = "variant") -> Column:
        return F.when(
            is_complete, F.try_variant_get("wrapped", f"$[0].{name}", data_type)
        )

    reason = (
        F.when(F.coalesce(F.trim("body"), F.lit("")) == "", "empty body")
        .when(~is_complete, "not a complete JSON object")
        .when(F.isnull("last_generated"), "no valid last_generated")
    )
    # Spark reads the setting when it resolves the parse expression. The explode stops the optimizer
    # from inlining the parse into every downstream filter.
    with default_settings(messages_df.sparkSession, _DUPLICATE_KEY_SETTINGS):
        parsed_df = messages_df.withColumn("wrapped", F.explode(F.array(wrapped)))
    return (
        parsed_df.withColumn("complete", is_object & has_sentinel)
        .withColumn("feed_id", _try_cast_variant(extract_field("feed_id"), STRING))
        .withColumn(
            "last_generated",
            _try_cast_variant(extract_field("last_generated"), TIMESTAMP),
        )
        .withColumn(
            "trips", extract_field("trips", f"array<{trip_type.simpleString()}>")
        )
        .withColumn("reason", reason)
        .drop("wrapped", "complete")
    )


def conform_messages(messages_df: DataFrame) -> DataFrame:
    """Explode each valid message into one row per trip, cast to the ``raw_trips`` schema.

    An invalid message yields one row with its ``reason`` and ``body`` instead, so that a single
    parse serves both the trip table and the quarantine table.
    """
    trip, is_valid = F.col("trip"), F.isnull("reason")
    columns = {
        field.name: _try_cast_variant(trip[field.name], field.dataType)
        for field in _SCALAR_FIELDS
    }
    columns["updated_at"] = F.col("last_generated")
    columns["num_stops_left"] = stops_left(trip["stop_time_updates"])
    exploded_trips = F.posexplode_outer(F.when(is_valid, F.col("trips")))
    return (
        parse_messages(messages_df)
        .withColumn("body", F.when(~is_valid, F.col("body")))
        .select("*", exploded_trips.alias("trip_position", "trip"))
        .filter(~is_valid | F.isnotnull("trip_position"))
        .select(
            *messages_df.columns,
            "reason",
            "trip_position",
            "feed_id",
            *(columns[name].alias(name) for name in RAW_TRIPS.names),
        )
    )


def _try_cast_variant(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null if the value is not valid for that type."""
    text = variant.try_cast("string")
    if data_type == STRING:
        return F.when(F.schema_of_variant(variant) == "STRING", text)
    return F.when(
        text.rlike(rf"\A(?:{_TYPE_PATTERNS[data_type]})\z"), text.try_cast(data_type)
    )
