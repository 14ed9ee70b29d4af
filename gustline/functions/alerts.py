"""Alert scalar rules: severity filter and level, activity flag, duration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severities the alerts job keeps, compared exactly (case and spaces matter).
KEPT_SEVERITIES = ["Moderate", "Severe", "Extreme"]


def is_kept_severity(severity: Column) -> Column:
    """True for exactly Moderate, Severe or Extreme; NULL and every other spelling are dropped."""
    return F.coalesce(severity.isin(KEPT_SEVERITIES), F.lit(False))


def severity_level(severity: Column) -> Column:
    """Extreme 4, Severe 3, Moderate 2, Minor 1, anything else (NULL included) 0."""
    return (
        F.when(severity == "Extreme", 4)
        .when(severity == "Severe", 3)
        .when(severity == "Moderate", 2)
        .when(severity == "Minor", 1)
        .otherwise(0)
        .cast("int")
    )


def is_active(effective_text: Column, expires_text: Column, effective: Column, expires: Column, as_of: Column) -> Column:
    """In force at ``as_of``: ``effective <= as_of < expires``; a missing bound is open.

    Three-valued: the NULL tests look at the raw text, so text that does not parse
    gives NULL unless the other side is false.
    """
    ends_later = expires_text.isNull() | (expires > as_of)
    has_started = effective_text.isNull() | (effective <= as_of)
    return ends_later & has_started


def duration_hours(effective: Column, expires: Column) -> Column:
    """Whole seconds from effective to expires over 3600, rounded half up to 6 places."""
    seconds = (F.unix_seconds(expires) - F.unix_seconds(effective)).cast("decimal(20,0)")
    return F.round(seconds / F.lit(3600), 6).cast("double")
