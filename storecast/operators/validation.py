"""Request validation as column expressions over whole request tables.

Sales uploads arrive as JSON text.  Bodies are parsed once into Spark's
VARIANT type, so each field's JSON type can be checked (a date must be a JSON
string, a store a whole number, ...) before it is typed.  A request is
rejected as a whole when any of its records is bad; validation needs no state
and no shuffle, so it runs the same in batch and in a stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storecast.schemas import FEATURES

# Fields of a sales record: whole numbers, numbers, and the date string.
WHOLE_FIELDS = ("store", "holiday_flag")
NUMBER_FIELDS = ("weekly_sales", "temperature", "fuel_price", "cpi", "unemployment")
TEXT_FIELDS = ("date",)
RECORD_FIELDS = ("store", "date", "weekly_sales", "holiday_flag", "temperature",
                 "fuel_price", "cpi", "unemployment")

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

DEFAULT_TOP_K = 3
MAX_TOP_K = 10


# --- prediction, search and chat requests ---------------------------------------------

def feature_check(requests: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, Column]:
    """``accepted`` when all features are present; ``missing`` names the
    null ones in model order (empty when accepted)."""
    names = F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in features])
    missing = F.filter(names, lambda x: x.isNotNull())
    accepted = F.lit(True)
    for f in features:
        accepted = accepted & F.col(f).isNotNull()
    return {"accepted": accepted, "missing": missing}


def search_check(query: Column, top_k: Column) -> dict[str, Column]:
    """``top_k`` with the default applied, and ``accepted`` when a query is
    given and the count lies in 1..10.  Blank queries are accepted."""
    k = F.coalesce(top_k, F.lit(DEFAULT_TOP_K))
    return {"top_k": k.cast("int"),
            "accepted": query.isNotNull() & k.between(1, MAX_TOP_K)}


def message_check(message: Column) -> Column:
    """A chat message needs its text; empty text and a missing thread id pass."""
    return message.isNotNull()


# --- JSON sales envelopes -------------------------------------------------------------

def parse_body(body: Column) -> Column:
    """The body as VARIANT; null for a null or malformed body.

    The parser stops after the first value, so the body is wrapped: text after
    it then breaks the whole, or leaves the closing mark out of place.
    """
    wrapped = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit(',"end":1}')))
    return F.when(F.try_variant_get(wrapped, "$.end", "int") == 1, F.try_variant_get(wrapped, "$.body", "variant"))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def envelope_array(v: Column, key: str) -> Column:
    """The array under ``key`` of a JSON object, else null."""
    is_object = _kind(v).startswith("OBJECT")
    arr = F.try_variant_get(v, f"$.{key}", "array<variant>")
    return F.when(is_object, arr)


def _field(e: Column, name: str) -> Column:
    return F.try_variant_get(e, f"$.{name}", "variant")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often ``use`` refers to it.

    Expressions inside array functions are computed anew at every mention.
    """
    return F.transform(F.array(value), use)[0]


def _is_whole(x: Column, kind: Column) -> Column:
    as_double = F.try_variant_get(x, "$", "double")
    text = F.try_variant_get(x, "$", "string")
    return (kind.isin(*_INTEGER_TYPES)
            | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
            | (kind.isin("DOUBLE", "FLOAT") & (as_double == F.floor(as_double)))
            | ((kind == "STRING") & text.rlike(_INTEGER_TEXT))) \
        & F.try_variant_get(x, "$", "int").isNotNull()


def _is_number(x: Column, kind: Column) -> Column:
    text = F.try_variant_get(x, "$", "string")
    return (kind.startswith("DECIMAL")
            | kind.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT")
            | ((kind == "STRING") & text.rlike(_NUMBER_TEXT) & F.try_variant_get(x, "$", "double").isNotNull()))


def _fits(e: Column, name: str) -> Column:
    """Whether record ``e`` has field ``name`` in its type; a JSON null has a kind of its own, a missing field none."""
    def check(x: Column, kind: Column) -> Column:
        if name in WHOLE_FIELDS:
            return _is_whole(x, kind)
        return _is_number(x, kind) if name in NUMBER_FIELDS else kind == "STRING"

    return _once(_field(e, name), lambda x: _once(_kind(x), lambda kind: check(x, kind)))


def record_problems(e: Column) -> Column:
    """Names of the fields of record ``e`` that break the schema (empty array
    when it is valid); a non-object record reports 'not an object'."""
    checks = [F.when(~F.coalesce(_fits(e, name), F.lit(False)), F.lit(name)) for name in RECORD_FIELDS]
    # Only an object has fields, so a record with all of them needn't be looked through for its kind.
    return _once(F.array_compact(F.array(*checks)), lambda fields: F.when(
        (F.size(fields) == 0) | _kind(e).startswith("OBJECT"), fields).otherwise(F.array(F.lit("not an object"))))


def check_sales_requests(requests: DataFrame, body: str = "body") -> DataFrame:
    """Validation of sales upload bodies, appended as columns.

    Adds ``_records`` (array<variant> or null), ``accepted``, ``n_records``
    (the records array length, null without one) and ``reason`` (null exactly
    when accepted).  The steps are separate projections, so each body is
    parsed once and each record checked once, however often later
    expressions refer to them.
    """
    parsed = requests.withColumn("_v", parse_body(F.col(body)))
    # Null as well when the body is no object.
    with_records = parsed.withColumn("_records", F.try_variant_get(F.col("_v"), "$.records", "array<variant>"))
    with_problems = with_records.withColumn(
        "_problems",
        F.filter(F.transform(F.transform("_records", record_problems), lambda p, i: F.when(
            F.size(p) > 0,
            F.concat(F.lit("record "), i.cast("string"), F.lit(": bad "), F.array_join(p, ",")))),
            lambda p: p.isNotNull()))
    reason = (F.when(F.col(body).isNull(), F.lit("null body"))
              .when(F.col("_v").isNull(), F.lit("malformed JSON"))
              .when(F.col("_records").isNull() & ~_kind(F.col("_v")).startswith("OBJECT"),
                    F.lit("body is not a JSON object"))
              .when(F.col("_records").isNull(), F.lit("no records array"))
              .when(F.size("_problems") > 0, F.col("_problems")[0]))
    checked = with_problems.withColumn("reason", reason)
    return (checked.withColumn("accepted", F.col("reason").isNull())
            .withColumn("n_records", F.size("_records").cast("int"))
            .drop("_v", "_problems"))


def typed_record(e: Column) -> list[Column]:
    """The eight fields of a valid record, typed (text numbers converted;
    the date stays as sent)."""
    out = []
    for name in RECORD_FIELDS:
        if name in WHOLE_FIELDS:
            out.append(F.try_variant_get(e, f"$.{name}", "int").alias(name))
        elif name in NUMBER_FIELDS:
            out.append(F.try_variant_get(e, f"$.{name}", "double").alias(name))
        else:
            out.append(F.try_variant_get(e, f"$.{name}", "string").alias(name))
    return out
