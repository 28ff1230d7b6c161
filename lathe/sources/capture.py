"""Decoding of captured endpoint traffic: request bodies, responses and time keys.

A captured request holds one record of the contact features, either as a CSV
line in a fixed column order or as a JSON object.  Decoding is a single
narrow projection built from JVM expressions (``from_json``, ``from_csv``,
``rlike``, ``try_cast``), so it stays inside whole-stage code generation and
runs the same way in batch and in a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The request record's features, in the order a CSV body lists them.
REQUEST_FEATURES = [
    "age", "job", "marital", "education", "default", "housing", "loan",
    "contact", "month", "day_of_week", "campaign", "pdays", "previous", "poutcome",
]
INTEGER_FEATURES = {"age", "campaign", "pdays", "previous"}

FEATURE_TYPES = {name: ("int" if name in INTEGER_FEATURES else "string") for name in REQUEST_FEATURES}

# Stored layout of the capture log; fixed here so that streams never infer it.
CAPTURE_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("variant", T.StringType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("caller_id", T.LongType()),
    T.StructField("source_ip", T.StringType()),
    T.StructField("inference_id", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("request_body", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("response_body", T.StringType()),
    T.StructField("latency_ms", T.DoubleType()),
])

LABEL_SCHEMA = T.StructType([
    T.StructField("label_id", T.LongType()),
    T.StructField("inference_id", T.StringType()),
    T.StructField("label_ts", T.TimestampType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("source", T.StringType()),
])

_RAW_SCHEMA = ", ".join(f"`{n}` string" for n in REQUEST_FEATURES)
# Possessive, so that a long quoted field takes no stack space.
_CSV_FIELD = '(?:"(?:[^"]|"")*+"|[^,"]*+)'
# A CSV line with exactly as many well-formed fields as there are features.
_CSV_SHAPE = "^" + _CSV_FIELD + "(?:," + _CSV_FIELD + "){" + str(len(REQUEST_FEATURES) - 1) + "}$"

DECODED_COLUMNS = [
    "event_id", "endpoint", "inference_id", "event_ts", "date", "hour",
    *REQUEST_FEATURES, "score",
]


def is_json_body(content_type: Column, body: Column) -> Column:
    """JSON when the media type says so; with no media type, when the body looks like an object."""
    media = F.lower(F.trim(content_type))
    return F.when(media.isNull(), F.ltrim(body).startswith("{")).otherwise(media.startswith("application/json"))


def response_score(status_code: Column, response_body: Column) -> Column:
    """The score in a successful response: a plain number or ``predictions[0].score``."""
    body = F.trim(response_body)
    from_json_doc = F.get_json_object(body, "$.predictions[0].score").try_cast("double")
    plain = body.try_cast("double")
    score = F.when(body.startswith("{"), from_json_doc).otherwise(plain)
    return F.when(status_code == 200, score)


def decode_requests(df: DataFrame, body: str = "request_body", content_type: str = "content_type") -> DataFrame:
    """Add the typed request features and ``bad_reason`` (null for a good row).

    A body is bad when it does not parse, when a CSV line has a field count
    other than the number of features, or when a value does not convert to its
    type.  JSON keys that are not features are ignored.
    """
    b, ct = F.col(body), F.col(content_type)
    json_doc = F.from_json(
        b,
        _RAW_SCHEMA + ", `_corrupt` string",
        {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    csv_doc = F.from_csv(
        b,
        _RAW_SCHEMA + ", `_corrupt` string",
        {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"},
    )
    out = (
        df.withColumn("_json", is_json_body(ct, b))
        .withColumn("_raw", F.when(F.col("_json"), json_doc).otherwise(csv_doc))
        .withColumn(
            "_shape_ok",
            F.when(F.col("_json"), F.col("_raw").isNotNull() & F.col("_raw._corrupt").isNull())
            .otherwise(b.rlike(_CSV_SHAPE)),
        )
    )
    typed = []
    bad_value = []
    for name in REQUEST_FEATURES:
        raw = F.col(f"_raw.`{name}`")
        if name in INTEGER_FEATURES:
            value = raw.try_cast("int")
            bad_value.append(F.when(raw.isNotNull() & value.isNull(), F.lit(name)))
        else:
            value = raw
        typed.append(F.when(F.col("_shape_ok"), value).alias(name))
    reason = (
        F.when(~F.col("_shape_ok"), F.when(F.col("_json"), F.lit("unparseable_json")).otherwise(F.lit("csv_shape")))
        .otherwise(F.concat(F.lit("bad_value:"), F.coalesce(*bad_value)))
    )
    keep = [c for c in df.columns if c not in REQUEST_FEATURES]
    return out.select(*keep, *typed, reason.alias("bad_reason"))


def format_problems(content_type: Column, body: Column) -> Column:
    """What is wrong with a request body, as an array of distinct (field, problem).

    ``unreadable`` (field ``(body)``, and then nothing else): null, not exactly
    one JSON object, or a CSV line with a quote that never closes.  ``missing``:
    a feature without a JSON key or beyond the last CSV field.  ``extra``: any
    other JSON key, or a CSV field past the last feature (``column_15``, ...).
    ``type``: an integer feature that is neither empty nor a 32-bit integer, in
    or out of quotes.
    """
    # The JSON reader ignores what follows a value.  Only if nothing does can the body
    # be the sole element of a list and the sole member of an object.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string,string>>")
    member = F.from_json(F.concat(F.lit('{"body":'), body, F.lit("}")), "map<string,map<string,string>>")
    one_object = (F.size(listed) == 1) & F.get(listed, F.lit(0)).isNotNull() & F.try_element_at(member, F.lit("body")).isNotNull()
    json_fields = F.map_entries(F.get(listed, F.lit(0)))
    # A quote opens or closes a stretch in which commas do not separate fields.
    closed = F.length(F.regexp_replace(body, '[^"]++', "")) % 2 == 0
    pieces = F.regexp_extract_all(F.concat(F.lit(","), body), F.lit(',((?:[^",]++|"[^"]*+")*+)'), F.lit(1))
    order = F.array(*[F.lit(n) for n in REQUEST_FEATURES])
    csv_fields = F.transform(pieces, lambda text, i: F.struct(
        F.coalesce(F.get(order, i), F.concat(F.lit("column_"), (i + 1).cast("string"))).alias("key"),
        F.regexp_replace(text, r'(?s)\A"(.*)"\z', "$1").alias("value")))
    is_json = is_json_body(content_type, body)
    fields = F.when(is_json, json_fields).otherwise(csv_fields)

    def problem(name: str):
        return lambda field: F.struct(field.alias("field"), F.lit(name).alias("problem"))

    keys = F.transform(fields, lambda f: f["key"])
    integers = F.array(*[F.lit(n) for n in REQUEST_FEATURES if n in INTEGER_FEATURES])
    wrong = F.filter(fields, lambda f: F.array_contains(integers, f["key"]) & (f["value"] != "")
                     & ~(f["value"].rlike(r"\A[+-]?[0-9]+\z") & f["value"].try_cast("int").isNotNull()))
    found = F.concat(
        F.transform(F.array_except(order, keys), problem("missing")),
        F.transform(F.array_except(keys, order), problem("extra")),
        F.transform(F.array_distinct(F.transform(wrong, lambda f: f["key"])), problem("type")),
    )
    readable = F.coalesce(F.when(is_json, one_object).otherwise(closed), F.lit(False))
    return F.when(readable, found).otherwise(F.array(problem("unreadable")(F.lit("(body)"))))


def with_time_keys(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Add the UTC ``date`` and ``hour`` of a timestamp, the capture table's partition keys."""
    return df.withColumn("date", F.to_date(F.col(ts))).withColumn("hour", F.hour(F.col(ts)))


def decode_capture(df: DataFrame) -> DataFrame:
    """Decoded capture rows: features, response score, time keys and ``bad_reason``."""
    decoded = decode_requests(df).withColumn("score", response_score(F.col("status_code"), F.col("response_body")))
    return with_time_keys(decoded)


def good_events(decoded: DataFrame) -> DataFrame:
    """The capture table's columns for rows whose request decoded cleanly."""
    return decoded.filter(F.col("bad_reason").isNull()).select(*DECODED_COLUMNS)


def quarantined_events(decoded: DataFrame) -> DataFrame:
    """Rows whose request did not decode, with the raw body and the reason."""
    return decoded.filter(F.col("bad_reason").isNotNull()).select(
        "event_id", "endpoint", "event_ts", "date", "hour", "content_type", "request_body", "bad_reason"
    )
