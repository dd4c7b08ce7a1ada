"""Crew CSV uploads of failure reports: typing, validation, quarantine and upsert.

Field crews upload spreadsheets by hand, so every field arrives as text in
several spellings: dates as ``2023-10-23``, ``10/23/2023`` or with a time;
costs with ``$`` and thousands commas; booleans as ``True``, ``0`` or ``yes``;
``NA`` or ``unknown`` for missing values.  :func:`coerce_reports` turns the
text into typed records with built-in expressions only, and flags each row
valid or not.  :func:`merge_reports` folds the valid reports into the failure
history by event id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetqc.functions.columns import normalize_failure_type, strip
from fleetqc.sources.schemas import FAILURE_RECORD_FIELDS

# Text that means "no value", compared case-insensitively after trimming.
MISSING_TOKENS = ("", "na", "n/a", "nan", "null", "unknown")
TRUE_TOKENS = ("true", "1", "yes")
FALSE_TOKENS = ("false", "0", "no")
EVENT_ID_PATTERN = r"^EVT_[0-9]{10}$"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def clean_text(c: str | Column) -> Column:
    """Trimmed text, NULL for the missing-value tokens."""
    t = strip(c)
    return F.when(~F.lower(t).isin(*MISSING_TOKENS), t)


def parse_date(c: Column) -> Column:
    """``yyyy-MM-dd``, ``MM/dd/yyyy`` or ``yyyy-MM-dd HH:mm:ss`` (date part kept); else NULL."""
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))
        .when(c.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(c, "MM/dd/yyyy"))
        .when(
            c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"),
            F.to_date(F.try_to_timestamp(c, F.lit("yyyy-MM-dd HH:mm:ss"))),
        )
    )


def parse_number(c: Column) -> Column:
    """A plain decimal after dropping one leading ``$`` and thousands commas; else NULL."""
    bare = F.regexp_replace(F.regexp_replace(c, r"^\$", ""), ",", "")
    return F.when(bare.rlike(_DECIMAL), bare.cast("double"))


def parse_whole(c: Column) -> Column:
    """A whole number (``4.0`` gives 4); fractions, words and numbers beyond 32 bits give NULL."""
    x = parse_number(c)
    return F.when(x == F.floor(x), x.try_cast("int"))


def parse_flag(c: Column) -> Column:
    low = F.lower(c)
    return F.when(low.isin(*TRUE_TOKENS), F.lit(True)).when(low.isin(*FALSE_TOKENS), F.lit(False))


def coerce_columns(
    df: DataFrame,
    dates: Sequence[str] = (),
    numbers: Sequence[str] = (),
    drop_bad_dates: bool = False,
) -> DataFrame:
    """Parse text columns in place: unparseable numbers and dates become NULL.

    With ``drop_bad_dates`` rows whose date columns do not parse are dropped,
    as the date-keyed analyses need.
    """
    out = df.withColumns({c: parse_date(clean_text(c)) for c in dates})
    out = out.withColumns({c: parse_number(clean_text(c)) for c in numbers})
    if drop_bad_dates:
        for c in dates:
            out = out.where(F.col(c).isNotNull())
    return out


def coerce_reports(raw: DataFrame) -> DataFrame:
    """Typed failure records from the uploaded text, one row per (source_file, line_no).

    Exact repeats (a file uploaded twice) count once.  ``valid`` is true when
    the event id is ``EVT_`` and ten digits and the panel and failure date are
    present.
    """
    rows = raw.dropDuplicates(["source_file", "line_no"])
    t = {c: clean_text(c) for c in FAILURE_RECORD_FIELDS}
    typed = rows.select(
        "source_file",
        "line_no",
        F.upper(t["event_id"]).alias("event_id"),
        t["panel_id"].alias("panel_id"),
        parse_date(t["failure_date"]).alias("failure_date"),
        normalize_failure_type(t["failure_type"]).alias("failure_type"),
        parse_whole(t["severity_level"]).alias("severity_level"),
        t["detection_method"].alias("detection_method"),
        parse_number(t["repair_cost_usd"]).alias("repair_cost_usd"),
        parse_number(t["downtime_hours"]).alias("downtime_hours"),
        parse_number(t["repair_time_hours"]).alias("repair_time_hours"),
        parse_date(t["repair_date"]).alias("repair_date"),
        t["root_cause"].alias("root_cause"),
        parse_flag(t["preventable"]).alias("preventable"),
        parse_flag(t["warranty_covered"]).alias("warranty_covered"),
        F.upper(t["site_id"]).alias("site_id"),
    )
    valid = (
        F.coalesce(F.col("event_id").rlike(EVENT_ID_PATTERN), F.lit(False))
        & F.col("panel_id").isNotNull()
        & F.col("failure_date").isNotNull()
    )
    return typed.withColumn("valid", valid)


def quarantine(raw: DataFrame, coerced: DataFrame) -> DataFrame:
    """The raw text of every invalid row, with its file and line."""
    bad = coerced.where(~F.col("valid")).select("source_file", "line_no")
    return raw.dropDuplicates(["source_file", "line_no"]).join(bad, ["source_file", "line_no"], "left_semi")


def merge_reports(history: DataFrame, coerced: DataFrame) -> DataFrame:
    """Upsert valid reports into the history by ``event_id``.

    For each event, start from its history record (all NULL if new) and apply
    its valid reports in ascending (source_file, line_no) order: a non-NULL
    report field replaces the field, a NULL one keeps it.  The result is the
    same however often the merge runs on the same inputs.  ``from_report`` is
    true for events a valid report names.
    """
    valid = coerced.where(F.col("valid"))
    order = F.struct("source_file", "line_no")
    fields = [c for c in FAILURE_RECORD_FIELDS if c != "event_id"]
    # The last non-NULL value of each field, per event, in upload order.
    latest = valid.groupBy("event_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_r_{c}") for c in fields],
        F.lit(True).alias("from_report"),
    )
    base = history.select(*FAILURE_RECORD_FIELDS)
    merged = base.join(latest, "event_id", "full")
    return merged.select(
        "event_id",
        *[F.coalesce(F.col(f"_r_{c}"), F.col(c)).alias(c) for c in fields],
        F.coalesce(F.col("from_report"), F.lit(False)).alias("from_report"),
    )
