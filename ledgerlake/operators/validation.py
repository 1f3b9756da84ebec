"""Contract validation of bronze envelopes, as column expressions over many files.

Every check yields violation rows ``(file_id, position, field, rule)`` and
never copies the offending value.  A file's verdict combines the shape of
its envelope (parsed, holds a list, list not empty) with the number of
records that have at least one violation.  Nothing is dropped or changed:
validation only reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions import contract as c
from ledgerlake.functions.stamps import calendar_date
from ledgerlake.functions.variants import (is_json_null, is_json_number, is_json_string,
                                           string_value, whole_number_as_long)
from ledgerlake.sources.bronze import envelope_records, field, parse_envelopes, with_path_parts

ALL_RULES = ("fields", "uuid", "email", "ip", "url", "date")


def _field_type_ok(name: str, value: Column) -> Column:
    text = F.try_variant_get(value, "$", "string")
    if name in c.DECIMAL_FIELDS:
        return is_json_number(value) | (is_json_string(value) & text.rlike(c.DECIMAL_TEXT))
    if name in c.INTEGER_FIELDS:
        return (whole_number_as_long(value).isNotNull()
                | (is_json_string(value) & text.rlike(c.INTEGER_TEXT)))
    return is_json_string(value)


def field_rule(name: str, rec: str = "rec") -> Column:
    """'missing', 'null' or 'type' for one contract key of a record, NULL when it passes."""
    value = field(name, rec)
    null_rule = F.lit(None).cast("string") if name in c.NULLABLE_FIELDS else F.lit("null")
    return (F.when(value.isNull(), F.lit("missing"))
            .when(is_json_null(value), null_rule)
            .when(~_field_type_ok(name, value), F.lit("type")))


def _format_ok(rule: str, text: Column) -> Column:
    if rule == "uuid":
        return c.uuid_ok(text)
    if rule == "email":
        return c.email_ok(text)
    if rule == "ip":
        return c.ip_ok(text)
    if rule == "url":
        return c.url_ok(text)
    if rule == "date":
        return calendar_date(text).isNotNull()
    raise ValueError(rule)


def format_rule(rule: str, name: str, rec: str = "rec") -> Column:
    """``rule`` when key ``name`` holds text that fails the format, else NULL."""
    text = string_value(field(name, rec))
    return F.when(text.isNotNull() & ~_format_ok(rule, text), F.lit(rule))


def _broken(name: str, rule: Column) -> Column:
    return F.when(rule.isNotNull(), F.struct(F.lit(name).alias("field"), rule.alias("rule")))


def _checks(rules: Sequence[str]) -> list[Column]:
    out = []
    for rule in rules:
        if rule == "fields":
            out += [_broken(n, field_rule(n)) for n in c.CONTRACT_FIELDS]
        else:
            out += [_broken(n, format_rule(rule, n)) for n in c.FORMAT_RULES[rule]]
    return out


def with_violations(records: DataFrame, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Add ``violations``: all broken (field, rule) pairs of a record, empty for a clean one.

    An element that is no object has the pair (NULL, 'not_object') when the field rule is
    checked.  ``records`` are as from ``envelope_records``; a file without records has none.
    """
    # Spark interprets all that a function with a lambda reads, so the many checks stay out of one.  The
    # lambda beside them keeps Spark from compiling them into a single method, which would be too large.
    found = F.array_except(F.array(*_checks(rules)), F.array(F.lit(None)))
    not_object = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("not_object").alias("rule")))
    is_element = F.col("position").isNotNull() & F.lit("fields" in rules)
    return records.withColumn("violations", F.when(F.col("rec").isNotNull(), found)
                              .otherwise(F.filter(not_object, lambda _: is_element)))


def judge_records(files: DataFrame) -> DataFrame:
    """Every record of the files with its violations: file_id, path, status, position, violations.

    A file without records has one row with a NULL position.  Violation rows and verdicts both
    follow from this table, so bodies are parsed once.
    """
    return with_violations(envelope_records(files, outer=True, fields=c.CONTRACT_FIELDS)).select(
        "file_id", "path", "status", "position", "violations")


def violation_rows(judged: DataFrame) -> DataFrame:
    """One row per violation.

    The outer explode keeps Spark from adding a filter that would run all checks a second time.
    """
    return (judged.select("file_id", "position", F.explode_outer("violations").alias("v"))
            .where(F.col("v").isNotNull()).select("file_id", "position", "v.field", "v.rule"))


def violations(records: DataFrame, rules: Sequence[str] = ALL_RULES) -> DataFrame:
    """Violation rows of every record (``records`` as from ``envelope_records``), without a shuffle."""
    return violation_rows(with_violations(records, rules))


def file_shapes(files: DataFrame) -> DataFrame:
    """Per file: ``file_id, path, records`` (array length, 0 when none) and ``status``."""
    parsed = parse_envelopes(files)
    return parsed.select("file_id", "path", F.coalesce(F.size("items"), F.lit(0)).cast("bigint")
                         .alias("records"), "status")


def verdicts(judged: DataFrame) -> DataFrame:
    """One verdict per file from its judged records.

    ``reason`` is unparsable, no_list, empty, bad_records or NULL; ``valid``
    is true exactly when there is no reason.
    """
    reason = F.coalesce(F.col("status"), F.when(F.col("bad_records") > 0, F.lit("bad_records")))
    return (judged.groupBy("file_id", "path", "status")
            .agg(F.count("position").alias("records"), F.count_if(F.size("violations") > 0).alias("bad_records"))
            .select("file_id", "path", "records", "bad_records", reason.alias("reason"), reason.isNull().alias("valid")))


def contract_alerts(verdict: DataFrame) -> DataFrame:
    """One alert row per invalid envelope; no record value appears."""
    bad = with_path_parts(verdict.where(~F.col("valid")), hour=False)
    return bad.select(F.lit("contract").alias("alert_type"), "year", "month", "day",
                      F.col("reason").alias("expectation"),
                      F.lit(None).cast("string").alias("column_name"), "file_id")


def schema_drift(records: DataFrame, day_cols: Sequence[str] = ("year", "month", "day")) -> DataFrame:
    """Per path day, keys beyond the contract ('extra') and contract keys absent ('missing')."""
    objects = records.where(F.col("rec").isNotNull())
    contract_keys = F.array(*[F.lit(k) for k in c.CONTRACT_FIELDS])
    keys = F.map_keys("rec")
    drift = F.concat(
        F.transform(F.array_except(keys, contract_keys),
                    lambda k: F.struct(k.alias("field"), F.lit("extra").alias("kind"))),
        F.transform(F.array_except(contract_keys, keys),
                    lambda k: F.struct(k.alias("field"), F.lit("missing").alias("kind"))))
    rows = with_path_parts(objects, hour=False).select(*day_cols, F.explode(drift).alias("d"))
    return (rows.groupBy(*day_cols, "d.field", "d.kind")
            .agg(F.count(F.lit(1)).alias("records")))


def file_verdict(files: DataFrame) -> DataFrame:
    """The given file rows without their bodies, each with its own verdict: records, bad_records and valid."""
    numbered = files.withColumn("_file", F.monotonically_increasing_id())
    judged = with_violations(envelope_records(numbered, outer=True, fields=c.CONTRACT_FIELDS))
    own = [name for name in numbered.columns if name != "body"]
    return (judged.groupBy(*own, "status")
            .agg(F.count("position").alias("records"), F.count_if(F.size("violations") > 0).alias("bad_records"))
            .withColumn("valid", F.col("status").isNull() & (F.col("bad_records") == 0)).drop("_file"))
