"""Decoding of logged scoring requests into feature records.

A request is ``(request_id, content_type, body)``.  Routing follows the
scoring handler: a content type of exactly ``text/csv`` is headerless CSV,
anything else (null included) is JSON.  JSON bodies are parsed once into a
VARIANT, which keeps an absent key apart from an explicit null and a number
apart from a quoted number.  A JSON object is one record, an array of
objects gives ordered records, an array of arrays gives positional records.
CSV bodies split at line breaks; blank lines are skipped; fields bind to the
features by position.

Everything happens inside the request's own row with higher-order
functions: parsing needs no shuffle, and one request's records stay
together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"

# Rejection reasons, in the order they are checked.
REASONS = ["malformed", "field_count", "missing_feature", "bad_type"]


def distinct_requests(requests: DataFrame) -> DataFrame:
    """Each ``request_id`` once: re-logged requests are identical rows.

    A partial-aggregated ``min`` keeps the earliest logged row, so the
    choice is stable and copies collapse before the shuffle.
    """
    first = F.min(F.struct("received_at", "content_type", "body")).alias("_r")
    return requests.groupBy("request_id").agg(first).select("request_id", "_r.*")


def _is_number(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).rlike(NUMERIC_VARIANT), F.lit(False))


def _json_value(v: Column) -> Column:
    """A variant as a double when it is a JSON number, else null."""
    return F.when(_is_number(v), F.variant_get(v, "$", "double"))


def _not_number_or_null(v: Column) -> Column:
    return v.isNotNull() & ~F.is_variant_null(v) & ~_is_number(v)


def _object_record(e: Column, pos: Column, features: list[str]) -> Column:
    fields = [F.variant_get(e, f"$.{name}", "variant") for name in features]
    return F.struct(
        pos.cast("int").alias("pos"),
        F.lit(None).cast("int").alias("n_fields"),
        F.array(*[_json_value(x) for x in fields]).alias("values"),
        F.array(*[x.isNotNull() for x in fields]).alias("present"),
        F.exists(F.array(*[_not_number_or_null(x) for x in fields]), lambda b: b).alias("bad"),
    )


def _positional_record(e: Column, pos: Column, features: list[str]) -> Column:
    items = F.variant_get(e, "$", "array<variant>")
    return F.struct(
        pos.cast("int").alias("pos"),
        F.size(items).cast("int").alias("n_fields"),
        F.array(*[_json_value(F.get(items, i)) for i in range(len(features))]).alias("values"),
        F.array_repeat(F.lit(True), len(features)).alias("present"),
        F.exists(items, _not_number_or_null).alias("bad"),
    )


#: Decimal numbers and the names of the special ones; casts also take type suffixes and hexadecimal text.
CSV_NUMBER = r"(?i)^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?$|^[+-]?(nan|inf|infinity)$"


def _csv_number(text: Column) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(CSV_NUMBER), t.try_cast("double"))


def _whole_json(body: Column) -> Column:
    """The body's one JSON value, or null.

    The parser ignores what follows a value, so the body is read as the first of two
    array elements: only a single whole value leaves the mark in second place.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(f',"{END_MARK}"]')))
    items = F.try_variant_get(pair, "$", "array<variant>")
    marked = (F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == END_MARK)
    return F.when(marked, F.get(items, F.lit(0)))


END_MARK = "end of body"


def _csv_value(text: Column) -> Column:
    x = _csv_number(text)
    return F.when(~F.isnan(x), x)


def _csv_bad(text: Column) -> Column:
    t = F.trim(text)
    return (t != F.lit("")) & _csv_number(text).isNull()


def _csv_record(line: Column, pos: Column, features: list[str]) -> Column:
    fields = F.split(line, ",", -1)
    return F.struct(
        pos.cast("int").alias("pos"),
        F.size(fields).cast("int").alias("n_fields"),
        F.array(*[_csv_value(F.get(fields, i)) for i in range(len(features))]).alias("values"),
        F.array_repeat(F.lit(True), len(features)).alias("present"),
        F.exists(fields, _csv_bad).alias("bad"),
    )


def _record_key(e: Column) -> Column:
    """Which station and bucket a JSON object is about: a text ``station_id`` and ``ts`` in epoch seconds."""
    station, ts = F.try_variant_get(e, "$.station_id", "variant"), F.try_variant_get(e, "$.ts", "variant")
    seconds = F.when(_is_number(ts), F.try_variant_get(ts, "$", "double"))
    return F.struct(
        F.when(F.schema_of_variant(station) == "STRING", F.try_variant_get(station, "$", "string")).alias("station_id"),
        F.when(seconds.between(0, LAST_SECOND), F.timestamp_seconds(seconds)).alias("ts"),
    )


#: End of the year 9999; later times can't be timestamps.
LAST_SECOND = 253_402_300_799


def parse_requests(requests: DataFrame, features: list[str], with_keys: bool = False) -> DataFrame:
    """One row per request with its ``format``, JSON ``kind`` and decoded ``records``.

    ``with_keys`` adds ``keys``: station and bucket of each record of JSON objects, as far as stated.

    ``records`` is an array of ``struct<pos, n_fields, values, present, bad>``
    in input order: ``values`` holds the features as doubles (null when
    absent, empty, JSON null or not a number), ``present`` tells whether each
    name appeared, ``bad`` whether some value was neither a number nor null.
    Bodies that do not parse, or parse to another JSON value, have no records
    and kind ``malformed``.
    """
    is_csv = F.coalesce(F.col("content_type") == F.lit("text/csv"), F.lit(False))
    # Parse once into columns; everything below refers to them, and the
    # optimizer keeps an expensive column that is used many times in its own step.
    base = requests.select(
        "*",
        F.when(is_csv, F.lit("csv")).otherwise(F.lit("json")).alias("format"),
        F.when(~is_csv, _whole_json(F.col("body"))).alias("_v"),
        F.when(
            is_csv,
            F.filter(
                F.transform(F.split(F.col("body"), "\n", -1), lambda s: F.regexp_replace(s, "\r$", "")),
                lambda s: s.rlike(r"\S"),
            ),
        ).alias("_lines"),
    )
    v = F.col("_v")
    shape = F.schema_of_variant(v)
    items = F.variant_get(v, "$", "array<variant>")
    kind = (
        F.when(F.col("format") == "csv", F.when(F.size("_lines") > 0, F.lit("csv")).otherwise(F.lit("malformed")))
        .when(v.isNull(), F.lit("malformed"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .when(
            shape.startswith("ARRAY")
            & F.forall(items, lambda e: F.coalesce(F.schema_of_variant(e).startswith("OBJECT"), F.lit(False))),
            F.lit("objects"),
        )
        .when(
            shape.startswith("ARRAY")
            & F.forall(items, lambda e: F.coalesce(F.schema_of_variant(e).startswith("ARRAY"), F.lit(False))),
            F.lit("arrays"),
        )
        .otherwise(F.lit("malformed"))
    )
    parsed = base.withColumn("kind", kind)
    k = F.col("kind")
    pv = F.col("_v")
    pitems = F.variant_get(pv, "$", "array<variant>")
    records = (
        F.when(k == "object", F.array(_object_record(pv, F.lit(0), features)))
        .when(k == "objects", F.transform(pitems, lambda e, i: _object_record(e, i, features)))
        .when(k == "arrays", F.transform(pitems, lambda e, i: _positional_record(e, i, features)))
        .when(k == "csv", F.transform(F.col("_lines"), lambda s, i: _csv_record(s, i, features)))
    )
    if with_keys:
        keys = F.when(k == "object", F.array(_record_key(pv))).when(k == "objects", F.transform(pitems, _record_key))
        parsed = parsed.withColumn("keys", keys)
    return parsed.withColumn("records", F.coalesce(records, F.array())).drop("_v", "_lines")


def _present_at(j: int):
    return lambda r: F.get(r["present"], j)


def judge_requests(parsed: DataFrame, features: list[str]) -> DataFrame:
    """Add ``accepted``, ``reason`` and ``missing`` to parsed requests.

    The first reason that applies wins: ``malformed``; ``field_count`` (a CSV
    line or positional record without exactly one field per feature);
    ``missing_feature`` (for JSON objects, a feature named in no record,
    also when there is no record); ``bad_type`` (a value that is neither a
    number nor null).  ``missing`` lists the absent names in feature order.
    """
    k = F.col("kind")
    recs = F.col("records")
    keyed = k.isin("object", "objects")
    missing = F.when(
        keyed,
        F.array_compact(
            F.array(
                *[
                    F.when(~F.exists(recs, _present_at(j)), F.lit(name))
                    for j, name in enumerate(features)
                ]
            )
        ),
    ).otherwise(F.array().cast("array<string>"))
    wrong_count = k.isin("arrays", "csv") & F.exists(recs, lambda r: r["n_fields"] != len(features))
    reason = (
        F.when(k == "malformed", F.lit("malformed"))
        .when(wrong_count, F.lit("field_count"))
        .when(F.size(missing) > 0, F.lit("missing_feature"))
        .when(F.exists(recs, lambda r: r["bad"]), F.lit("bad_type"))
    )
    return parsed.select(
        "*",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        F.when(reason == "missing_feature", missing).otherwise(F.array().cast("array<string>")).alias("missing"),
    )


def keep_records(parsed: DataFrame, condition) -> DataFrame:
    """Empty the records of requests that fail ``condition`` instead of dropping the rows.

    A row filter on a parse outcome would be pushed below the projection that
    parses the bodies and parse them a second time; emptying the record array
    keeps a single parse, and the empty requests yield no records.
    """
    return parsed.withColumn("records", F.when(condition, F.col("records")).otherwise(F.array()))


def explode_records(parsed: DataFrame, features: list[str], keep: list[str] | None = None) -> DataFrame:
    """One row per decoded record: ``request_id, format, pos, n_fields`` and the features."""
    cols = ["request_id", *(keep or []), "format"]
    # explode_outer plus a filter on the generated column: with a plain explode the
    # optimizer infers a size(records) > 0 filter below the projection, which would
    # parse every body twice.
    rec = parsed.select(*cols, F.explode_outer("records").alias("_r")).where(F.col("_r").isNotNull())
    return rec.select(
        *cols,
        F.col("_r.pos").alias("pos"),
        F.col("_r.n_fields").alias("n_fields"),
        *[F.get(F.col("_r.values"), j).alias(name) for j, name in enumerate(features)],
    )


def decode_requests(requests: DataFrame, features: list[str]) -> DataFrame:
    """Feature records of every distinct request (see module docs)."""
    return explode_records(parse_requests(distinct_requests(requests), features), features)
