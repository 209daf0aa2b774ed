"""Encode latest-reading records as topic messages and decode them back.

The same expressions serve batch frames and streaming frames: nothing here
aggregates except ``dedupe_stream_readings`` (batch, whole history) and
``dedupe_stream`` (streaming, bounded by a watermark).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake import schemas
from airlake.functions import json as J
from airlake.functions.once import computed_once

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def iso_text(ts: Column) -> Column:
    """An instant as ISO-8601 text with microseconds and offset (+00:00)."""
    return F.date_format(ts, ISO_INSTANT)


def parameter_label(record: Column) -> Column:
    """The parameter part of a message key, whatever shape ``parameter`` has.

    Object with a name -> the name; absent, or an object without name -> 'unknown';
    a string or number -> its text; JSON null (parameter or its name) -> 'None'.
    """
    param = J.field(record, "$.parameter")
    name = J.field(record, "$.parameter.name")
    from_object = (
        F.when(name.isNull(), F.lit("unknown"))
        .when(J.is_null_value(name), F.lit("None"))
        .otherwise(J.scalar_text(name))
    )
    return (
        F.when(param.isNull(), F.lit("unknown"))
        .when(J.is_null_value(param), F.lit("None"))
        .when(J.is_object(param), from_object)
        .otherwise(J.scalar_text(param))
    )


def message_key(location_id: Column, record: Column) -> Column:
    """'{polled station}_{parameter label}'."""
    return F.concat(location_id.cast("string"), F.lit("_"), parameter_label(record))


def message_value(record: Column, location_id: Column, produced_at: Column) -> Column:
    """JSON text of the record plus location_id (when the record has none) and produced_at.

    A location_id present in the record wins, even a null one; produced_at
    always replaces any value the record carries.
    """
    fields = record.cast("map<string,variant>")
    kept = F.map_filter(fields, lambda k, _: k != F.lit("produced_at"))
    with_station = F.when(F.map_contains_key(fields, F.lit("location_id")), kept).otherwise(
        F.map_concat(kept, F.create_map(F.lit("location_id"), J.from_long(location_id)))
    )
    stamped = F.map_concat(with_station, F.create_map(F.lit("produced_at"), J.from_string(iso_text(produced_at))))
    return F.to_json(stamped)


def message_keys(records: DataFrame) -> DataFrame:
    """poll_id, position and the message key of each latest-readings record."""
    return records.select("poll_id", "position", message_key(F.col("location_id"), F.col("record")).alias("key"))


def encode_messages(records: DataFrame, produced_at: Column | None = None) -> DataFrame:
    """poll_id, position and the JSON message body of each record.

    ``produced_at`` defaults to the poll time of the response.
    """
    stamp = F.col("polled_at") if produced_at is None else produced_at
    return records.select(
        "poll_id", "position", message_value(F.col("record"), F.col("location_id"), stamp).alias("value")
    )


def to_messages(records: DataFrame, produced_at: Column | None = None) -> DataFrame:
    """poll_id, position, key and value text of each record: what the producer publishes."""
    stamp = F.col("polled_at") if produced_at is None else produced_at
    return records.select(
        "poll_id",
        "position",
        message_key(F.col("location_id"), F.col("record")).alias("key"),
        message_value(F.col("record"), F.col("location_id"), stamp).alias("value"),
    )


def classify_messages(messages: DataFrame) -> DataFrame:
    """Adds ``payload`` (the VARIANT of the message, parsed once) and ``reason`` (NULL for a decodable message)."""
    text = F.col("value").cast("string")
    parsed = J.with_parsed(messages, F.when(F.is_valid_utf8(text), text), "payload")
    # Valid JSON is an object exactly if it begins like one.
    begins_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .when(F.col("payload").isNull(), F.lit("invalid_json"))
        .when(~begins_object, F.lit("not_object"))
    )
    return parsed.withColumn("reason", reason)


def decoded_payloads(messages: DataFrame) -> DataFrame:
    """Messages whose value is valid UTF-8 JSON holding an object, with payload as VARIANT."""
    return classify_messages(messages).where(F.col("reason").isNull()).drop("reason")


def decode_messages(messages: DataFrame) -> DataFrame:
    """partition, offset and the decoded object as JSON text."""
    return decoded_payloads(messages).select("partition", "offset", F.to_json("payload").alias("payload"))


def message_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: partition, offset, reason and the raw value."""
    return (
        classify_messages(messages)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "reason", F.col("value").alias("raw"))
    )


# Message fields that stream columns are read from.
FIELDS = {
    "_station": "$.location_id",
    "_listed_station": "$.locationsId",
    "_sensor": "$.sensorsId",
    "_value": "$.value",
    "_time": "$.datetime",
    "_place": "$.coordinates",
    "_produced": "$.produced_at",
}


def _flat_readings(decoded: DataFrame, keep: Sequence[str], consumed_at: Column) -> DataFrame:
    """The columns ``keep`` and the stream table columns of decoded messages."""
    fields = computed_once(decoded, {name: J.field(F.col("payload"), path) for name, path in FIELDS.items()})
    own, when, place = F.col("_station"), F.col("_time"), F.col("_place")
    # Only a location_id that is absent, null or 0 gives way; one of another type reads as NULL.
    no_own = own.isNull() | J.is_null_value(own) | F.coalesce(J.as_double(own) == 0, F.lit(False))
    timed, placed = J.is_object(when), J.is_object(place)
    return fields.select(
        *keep,
        F.when(no_own, J.as_long(F.col("_listed_station"))).otherwise(J.as_long(own)).alias("location_id"),
        J.as_long(F.col("_sensor")).alias("sensors_id"),
        J.as_double(F.col("_value")).alias("value"),
        J.as_instant(F.when(timed, J.field(when, "$.utc")).otherwise(when)).alias("datetime_utc"),
        F.when(timed, J.as_string(J.field(when, "$.local"))).alias("datetime_local"),
        F.when(placed, J.as_double(J.field(place, "$.latitude"))).alias("latitude"),
        F.when(placed, J.as_double(J.field(place, "$.longitude"))).alias("longitude"),
        J.as_instant(F.col("_produced")).alias("produced_at"),
        consumed_at.cast("timestamp").alias("consumed_at"),
    )


def consumed_at_column(consumed_at: dt.datetime | str | None) -> Column:
    return F.current_timestamp() if consumed_at is None else F.lit(consumed_at).cast("timestamp")


def flatten_messages(decoded: DataFrame, consumed_at: dt.datetime | str | None = None) -> DataFrame:
    """partition, offset and the stream table columns of each decoded message."""
    return _flat_readings(decoded, ("partition", "offset"), consumed_at_column(consumed_at))


def stream_readings(messages: DataFrame, consumed_at: dt.datetime | str | None = None) -> DataFrame:
    """Topic messages -> stream table rows (undecodable messages give nothing)."""
    return _flat_readings(decoded_payloads(messages), (), consumed_at_column(consumed_at))


def classified_readings(messages: DataFrame, consumed_at: dt.datetime | str | None = None) -> DataFrame:
    """Every message with its stream table columns, or with the ``reason`` why it has none.

    Also ``partition``, ``offset`` and, for a rejected message, its value as ``raw``.
    """
    raw = F.when(F.col("reason").isNotNull(), F.col("value")).alias("raw")
    # The value gives way to the reading's value, so it is put under its new name first.
    classified = classify_messages(messages).select("partition", "offset", "reason", "payload", raw)
    return _flat_readings(classified, ("partition", "offset", "reason", "raw"), consumed_at_column(consumed_at))


READING_KEYS = ("location_id", "sensors_id", "datetime_utc")


def dedupe_stream_readings(flat: DataFrame) -> DataFrame:
    """One row per (location_id, sensors_id, datetime_utc) over the whole history.

    The earliest produced_at wins (NULL last), then the lowest partition, then
    the lowest offset.  A grouped min of an ordered struct, so map-side
    aggregation folds republished copies before the shuffle.
    """
    rest = [c for c in schemas.STREAM_COLUMNS if c not in READING_KEYS]
    order = F.struct(
        F.col("produced_at").isNull().alias("_late"),
        F.col("produced_at").alias("_produced"),
        F.col("partition").alias("_partition"),
        F.col("offset").alias("_offset"),
        *[F.col(c) for c in rest],
    )
    return flat.groupBy(*READING_KEYS).agg(F.min(order).alias("_first")).select(
        *READING_KEYS, *[F.col(f"_first.{c}").alias(c) for c in rest]
    ).select(*schemas.STREAM_COLUMNS)


def dedupe_stream(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Streaming dedupe of republished readings, keeping state for ``delay`` of produced_at.

    The watermark is on production time, not reading time: a quiet station's
    reading can be days old yet is republished on every poll.  Set ``delay``
    above the poll interval.  Copies arriving after their state expired pass
    through again; the batch dedupe and staging dedupe remove them.
    """
    return stream.withWatermark("produced_at", delay).dropDuplicatesWithinWatermark(list(READING_KEYS))
