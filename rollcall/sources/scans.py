"""Decoding posted check-in bodies into typed requests.

A body is a JSON object with ``staff_id`` and ``token`` as JSON strings and
an optional ``confirm`` flag. Bodies are parsed once into Spark's variant
type, which keeps the JSON type of every member, so a number typed as a
staff ID can be told apart from a string without any Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import clean_id

# Accepted spellings of the confirm flag when sent as a string (any case),
# and which of them mean true. The numbers 1 and 0 are accepted as well.
CONFIRM_WORDS = ["true", "false", "1", "0", "yes", "no", "on", "off", "t", "f", "y", "n"]
CONFIRM_TRUE_WORDS = ["true", "1", "yes", "on", "t", "y"]

INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]

# Reasons for setting a body apart, in the order they are checked.
REASONS = ["not_json", "missing_field", "bad_type", "blank_staff_id"]


def distinct_scans(raw: DataFrame) -> DataFrame:
    """One row per scan_id: copies and redeliveries collapse to the earliest arrival.

    The row that arrived first supplies ``ts`` and ``body``, so the result
    does not depend on copies agreeing. The aggregation is partial on the map
    side, so even a scan_id delivered millions of times reaches the shuffle
    as one row per input split.
    """
    first = F.min(F.struct("ingested_at", "ts", "body"))
    return raw.groupBy("scan_id").agg(first.alias("_f")).select("scan_id", "_f.ts", "_f.ingested_at", "_f.body")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once per row.

    Spark moves conditions below the columns they use and computes those again
    in each condition, but not below an exploded array.
    """
    return df.select("*", F.explode(F.array(value)).alias(name))


def _members(body: str, parsed: str) -> Column:
    """Text and JSON type of a request's members, null when absent, and whether the body is an object.

    The parser stops after the first value, so ``parsed`` is the body as the only
    element of an array: text after it breaks the array or adds an element. A
    body with a closing bracket could end the array itself; it must also parse
    as an object's member, which no such text survives.
    """
    member = F.try_parse_json(F.concat(F.lit('{"body":'), body, F.lit("}")))
    whole = F.variant_get(parsed, "$[1]", "variant").isNull() & (~F.contains(F.col(body), F.lit("]")) | member.isNotNull())
    # Only an object has members. The type of a whole value is costly, so it is taken of the others alone.
    is_object = F.when(F.variant_get(parsed, "$[0].staff_id", "variant").isNotNull(), True).otherwise(
        F.schema_of_variant(F.variant_get(parsed, "$[0]", "variant")).startswith("OBJECT"))
    fields = [F.coalesce(whole & is_object, F.lit(False)).alias("is_object")]
    for name in ("staff_id", "token", "confirm"):
        value = F.variant_get(parsed, f"$[0].{name}", "variant")
        fields += [F.variant_get(value, "$", "string").alias(name), F.schema_of_variant(value).alias(f"{name}_type")]
    return F.struct(*fields)


def decode_bodies(scans: DataFrame) -> DataFrame:
    """Add ``staff_id``, ``token``, ``confirm`` and ``reason`` to rows with a ``body``.

    ``reason`` is null for a well-formed request, else the first failed rule.
    ``staff_id`` is trimmed of surrounding Unicode white space and upper-cased;
    ``token`` is kept exactly as sent; ``confirm`` is false when absent or null.
    Of a repeated member the last one counts.
    """
    scans.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    sid_t, tok_t, con_t = (F.col(f"_m.{n}_type") for n in ("staff_id", "token", "confirm"))
    con_text = F.lower("_m.confirm")
    confirm_ok = (con_t.isNull() | con_t.isin("VOID", "BOOLEAN")
                  | (con_t.isin(INTEGER_TYPES) & con_text.isin("0", "1"))
                  | ((con_t == "STRING") & con_text.isin(CONFIRM_WORDS)))
    missing = [t.isNull() | (t == "VOID") for t in (sid_t, tok_t)]
    reason = (F.when(~F.col("_m.is_object"), "not_json")
              .when(missing[0] | missing[1], "missing_field")
              .when((sid_t != "STRING") | (tok_t != "STRING") | ~confirm_ok, "bad_type")
              .when(F.col("_staff") == "", "blank_staff_id"))
    parsed = _once(scans, "_a", F.try_parse_json(F.concat(F.lit("["), "body", F.lit("]"))))
    return (_once(_once(parsed, "_m", _members("body", "_a")), "_staff", clean_id("_m.staff_id"))
            .withColumn("reason", reason)
            .withColumn("staff_id", F.when(F.col("reason").isNull(), F.col("_staff")))
            .withColumn("token", F.when(F.col("reason").isNull(), F.col("_m.token")))
            .withColumn("confirm", F.when(F.col("reason").isNull(),
                                          F.coalesce(con_text.isin(CONFIRM_TRUE_WORDS),
                                                     F.lit(False))))
            .drop("_a", "_m", "_staff"))


def typed_scans(decoded: DataFrame) -> DataFrame:
    """Well-formed requests as typed rows."""
    return (decoded.where(F.col("reason").isNull())
            .select("scan_id", "ts", "ingested_at", "staff_id", "token", "confirm"))


def quarantined_scans(decoded: DataFrame) -> DataFrame:
    """Bodies that fail the request schema, with the first failed rule."""
    return (decoded.where(F.col("reason").isNotNull())
            .select("scan_id", "ts", "body", "reason"))
