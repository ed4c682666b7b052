"""Decoding of feed messages (JSON text) into typed columns.

Each message is parsed once into a VARIANT with ``try_parse_json``; field
types are then read from the variant, which tells a JSON integer from a
quoted or fractional one.  Every message gets a verdict:

* ``not_json``        the payload is not one complete JSON object;
* ``no_listing_id``   ``listing_id`` is absent or null;
* ``bad_listing_id``  ``listing_id`` is not an integer (quoted, fractional,
  out of range);
* ``missing_field``   calendar only: ``date`` or ``available`` absent or null.

Rows with no reason are accepted.  All of this is built-in expressions, so
batch and streaming jobs share it and no Python runs per message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.money import MONEY_TYPE, money_to_decimal

# Declared message layouts.  bigint fields take JSON integers only (a quoted
# or fractional number is not an integer); string fields take JSON strings;
# money fields take money text or a JSON number.
REVIEW_MESSAGE = "listing_id bigint, id bigint, date string, reviewer_id bigint, reviewer_name string, comments string"
CALENDAR_MESSAGE = "listing_id bigint, date string, available string, price string"


def _fields(layout: str) -> list[tuple[str, str]]:
    return [tuple(part.split()) for part in layout.split(",")]


# JSON white space, allowed around the top-level object.
_JSON_BLANKS = " \t\n\r"


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _kind_of(name: str) -> Column:
    """Variant type name of a field: BIGINT, STRING, DECIMAL(p,s), VOID (null), NULL if absent."""
    return F.schema_of_variant(_field(F.col("_v"), name))


def _parse(feed: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """Parse every payload once and read the type of each field once.

    Later projections refer to these columns, so the JSON work is not
    repeated per output column.  Payloads are parsed as the only element of an
    array, so text after a complete object is noticed.  A payload is one
    object when that works and it starts with ``{`` and ends with ``}``.  JSON
    leaves repeated field names open; such a payload is rejected.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit("]")))
    parsed = feed.select("msg_id", "ingest_ts", "payload", listed.alias("_all")).select(
        "msg_id", "ingest_ts", "payload", F.try_variant_get("_all", "$[0]", "variant").alias("_v"),
        F.try_variant_get("_all", "$[1]", "variant").isNull().alias("_single"))
    return parsed.select(
        "*",
        (F.col("_v").isNotNull() & F.col("_single") & _braced(F.col("payload"))).alias("_object"),
        *[_kind_of(f).alias(f"_k_{f}") for f in fields])


def _braced(payload: Column) -> Column:
    text = F.btrim(payload, F.lit(_JSON_BLANKS))
    return text.startswith("{") & text.endswith("}")


def _kind(name: str) -> Column:
    return F.col(f"_k_{name}")


def _present(name: str) -> Column:
    return _kind(name).isNotNull() & (_kind(name) != F.lit("VOID"))


def _integer(name: str) -> Column:
    return F.when(_kind(name) == F.lit("BIGINT"), F.try_variant_get(F.col("_v"), f"$.{name}", "bigint"))


def _text_only(name: str) -> Column:
    """The field when it is a JSON string, else NULL."""
    return F.when(_kind(name) == F.lit("STRING"), F.try_variant_get(F.col("_v"), f"$.{name}", "string"))


def _as_text(name: str) -> Column:
    """The field as text: strings as sent, other scalars as their JSON text."""
    return F.when(_present(name), F.try_variant_get(F.col("_v"), f"$.{name}", "string"))


def _money(name: str) -> Column:
    """An amount sent as money text or as a JSON number."""
    number = _kind(name).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(number, F.try_variant_get(F.col("_v"), f"$.{name}", MONEY_TYPE)).otherwise(
        money_to_decimal(_text_only(name)))


def _verdict(required: tuple[str, ...]) -> Column:
    reason = (F.when(~F.col("_object"), F.lit("not_json"))
              .when(~_present("listing_id"), F.lit("no_listing_id"))
              .when(_kind("listing_id") != F.lit("BIGINT"), F.lit("bad_listing_id")))
    if required:
        present = _present(required[0])
        for name in required[1:]:
            present = present & _present(name)
        reason = reason.when(~present, F.lit("missing_field"))
    return reason


def _with_verdict(parsed: DataFrame, required: tuple[str, ...]) -> DataFrame:
    return parsed.withColumn("reason", _verdict(required)).withColumn("ok", F.col("reason").isNull())


def decode_messages(feed: DataFrame, layout: str, required: tuple[str, ...] = (),
                    text_as_sent: bool = False) -> DataFrame:
    """Feed rows with ``ok``, ``reason`` and one typed column per field of
    the declared ``layout``; decoded columns are NULL on rejected rows.

    ``text_as_sent`` returns a non-string scalar in a string field as its
    JSON text instead of NULL.
    """
    fields = _fields(layout)
    checked = _with_verdict(_parse(feed, tuple(name for name, _ in fields)), required)
    ok = F.col("ok")

    def value(name: str, kind: str) -> Column:
        if kind == "bigint":
            return _integer(name)
        if kind == "money":
            return _money(name)
        return _as_text(name) if text_as_sent else _text_only(name)
    return checked.select("msg_id", "ingest_ts", "ok", "reason",
                          *[F.when(ok, value(name, kind)).alias(name) for name, kind in fields],
                          "payload")


def decode_review_messages(feed: DataFrame) -> DataFrame:
    """Review feed rows decoded with the review message layout.

    Text fields (``date``, ``reviewer_name``, ``comments``) are kept only when
    they are JSON strings; ``listing_id``, ``id`` and ``reviewer_id`` only
    when they are JSON integers.  Rejected rows keep ``payload``.
    """
    return decode_messages(feed, REVIEW_MESSAGE)


def decode_calendar_messages(feed: DataFrame) -> DataFrame:
    """Calendar feed rows decoded with the calendar message layout.

    ``date`` and ``available`` must be present and not null.  ``date``,
    ``available`` and ``price`` are returned as sent (case kept, so ``T``
    stays ``T``); a number is returned as its JSON text.
    """
    return decode_messages(feed, CALENDAR_MESSAGE, ("date", "available"), text_as_sent=True)
