"""Stored UV-provider responses: flattening, rejects and message encoding.

A response body is parsed once into Spark's VARIANT type; members are read
from it by path with their JSON type checked, so a member of another type
gives NULL instead of being coerced. A body is only accepted when it is
valid JSON as a whole and its top-level object has an object member
``result``; a cut-off body never is, however much of it could be read.
Where an object names a member twice, the last one counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from helioguard.functions.parsing import iso_utc_text, parse_iso_utc, plain_number_text, utc_day
from helioguard.schemas import POLLED_CITY

NO_BODY = "no body"
INVALID_JSON = "invalid json"
NO_RESULT = "no result"

_JSON_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def _whole_document(body: Column) -> Column:
    """The body parsed as JSON; NULL when it is not one valid value.

    The parser accepts a complete value followed by other text. Inside an
    array and inside an object such text is either an error or another
    element, so the body must parse in both and be the array's only element.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"d":'), body, F.lit("}")))
    alone = member.isNotNull() & F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))


# The members read from ``result``, each kept as a variant so its JSON type
# can be checked before it is converted. Casting ``result`` to this struct
# succeeds only when it is an object, and reads only these members.
_RESULT_MEMBERS = "struct<uv variant, uv_max_time variant, uv_max variant>"


def _json_type(member: Column) -> Column:
    return F.schema_of_variant(member)


def _json_number(member: Column) -> Column:
    return F.when(_json_type(member).rlike(_JSON_NUMBER_TYPES), F.try_variant_get(member, "$", "double"))


def _json_string(member: Column) -> Column:
    return F.when(_json_type(member) == "STRING", F.try_variant_get(member, "$", "string"))


def _with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """``df`` with a column ``name`` holding ``expr``, evaluated once per row.

    The value comes out of a one-element generator. The optimiser copies an
    expression into every filter and projection that uses its column, but it
    cannot copy a generator's output, so a costly ``expr`` (parsing a
    document) is not repeated for each use.
    """
    return df.select("*", F.inline(F.array(F.struct(expr.alias(name)))))


def classify_responses(responses: DataFrame) -> DataFrame:
    """Adds ``_result`` (the members of the body's ``result`` object) and
    ``_reason`` (NULL for a usable response, else why it is not).

    Sets the session to accept objects that name a member twice, which are
    valid JSON but which Spark refuses by default."""
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = _with_column_once(responses, "_doc", _whole_document(F.col("body")))
    parsed = _with_column_once(parsed, "_result", F.try_variant_get(F.col("_doc"), "$.result", _RESULT_MEMBERS))
    reason = (
        F.when(F.col("body").isNull(), F.lit(NO_BODY))
        .when(F.col("_doc").isNull(), F.lit(INVALID_JSON))
        .when(F.col("_result").isNull(), F.lit(NO_RESULT))
    )
    return parsed.withColumn("_reason", reason)


def flatten_responses(responses: DataFrame) -> DataFrame:
    """(response_id, polled_at, uv_index, uv_max_ts, uv_index_max) of every
    response with a result; a member that is null, absent or of another JSON
    type gives NULL and the row stays."""
    ok = classify_responses(responses).where(F.col("_reason").isNull())
    result = F.col("_result")
    return ok.select(
        "response_id",
        "polled_at",
        _json_number(result.uv).alias("uv_index"),
        parse_iso_utc(_json_string(result.uv_max_time)).alias("uv_max_ts"),
        _json_number(result.uv_max).alias("uv_index_max"),
    )


def response_rejects(responses: DataFrame) -> DataFrame:
    """(response_id, polled_at, http_status, reason) of every response that
    carries no UV result. With :func:`flatten_responses` it accounts for
    every input row exactly once."""
    return (
        classify_responses(responses)
        .where(F.col("_reason").isNotNull())
        .select("response_id", "polled_at", "http_status", F.col("_reason").alias("reason"))
    )


def encode_messages(flat: DataFrame, city: str = POLLED_CITY) -> DataFrame:
    """(response_id, msg_key, msg_value): the live message of each flattened
    response.

    The key is the poll time in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSZ``. The
    value is four space-separated tokens: UV, time of the daily maximum (same
    format), maximum UV and the city; a NULL field is written ``None``.
    """
    none = F.lit("None")
    value = F.concat_ws(
        " ",
        F.coalesce(plain_number_text(F.col("uv_index")), none),
        F.coalesce(iso_utc_text(F.col("uv_max_ts")), none),
        F.coalesce(plain_number_text(F.col("uv_index_max")), none),
        F.lit(city),
    )
    return flat.select("response_id", iso_utc_text(F.col("polled_at")).alias("msg_key"), value.alias("msg_value"))


SKIN_TYPES = range(1, 7)


def safe_exposure(responses: DataFrame) -> DataFrame:
    """(lat, lng, day, skin_type, safe_minutes, responses): the shortest safe
    exposure time per polled location, UTC day and skin type, and how many
    responses gave one. Copies of a response count once."""
    ok = classify_responses(responses).where(F.col("_reason").isNull())
    minutes = [
        _json_number(F.try_variant_get("_doc", f"$.result.safe_exposure_time.st{i}", "variant")) for i in SKIN_TYPES
    ]
    given = ok.select("response_id", "lat", "lng", utc_day(F.col("polled_at")).alias("day"), F.array(*minutes).alias("minutes"))
    each = given.dropDuplicates(["response_id"]).select("lat", "lng", "day", F.posexplode("minutes").alias("place", "minutes"))
    return (
        each.where("minutes is not null")
        .groupBy("lat", "lng", "day", (F.col("place") + 1).alias("skin_type"))
        .agg(F.min("minutes").alias("safe_minutes"), F.count(F.lit(1)).alias("responses"))
    )
