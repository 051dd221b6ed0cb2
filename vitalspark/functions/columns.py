"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five vital signs charted on the readings sheet, in sheet order.
VITALS = ("T", "P", "R", "NBPS", "NBPD")
# Patient attributes from the attribute sheet, in sheet order.
ATTRIBUTES = ("Gender", "Age", "Comorbidities", "Antibiotics", "Bacteria")
# The ten model features: attributes, then the standardized vital means.
FEATURES = ATTRIBUTES + VITALS

_EULER_GAMMA = 0.5772156649015329


def nan_to_null(c: Column) -> Column:
    """NaN becomes SQL NULL, so averages skip it like any missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def is_missing_category(c: Column) -> Column:
    """A category cell is missing when null or the literal text '0'."""
    return c.isNull() | (c == F.lit("0"))


def presence_flag(c: Column) -> Column:
    """1 when a category was recorded (not null and not '0'), else 0."""
    return F.when(is_missing_category(c), F.lit(0)).otherwise(F.lit(1)).cast("int")


def sigmoid(z: Column) -> Column:
    """Logistic function that never overflows: exp is only taken of -|z|."""
    e = F.exp(-F.abs(z))
    return F.when(z >= 0, F.lit(1.0) / (F.lit(1.0) + e)).otherwise(e / (F.lit(1.0) + e))


def digamma(n: Column) -> Column:
    """Digamma function for arguments >= 1.

    Shifts the argument up by six with the recurrence psi(x) = psi(x + 1) - 1/x
    and evaluates the asymptotic series there; the truncation error is below
    2e-12 for every argument >= 1.
    """
    x = n.cast("double")
    y = x + F.lit(6.0)
    inv = F.lit(1.0) / y
    inv2 = inv * inv
    series = (F.log(y) - F.lit(0.5) * inv
              - inv2 * (F.lit(1.0 / 12) - inv2 * (F.lit(1.0 / 120) - inv2 * (
                  F.lit(1.0 / 252) - inv2 * (F.lit(1.0 / 240) - inv2 * F.lit(1.0 / 132))))))
    shift = sum((F.lit(1.0) / (x + F.lit(float(i))) for i in range(6)), F.lit(0.0))
    return series - shift


def digamma_scalar(n: float) -> float:
    """Digamma of a positive integer, computed on the driver (tests, tiny tables)."""
    if n == int(n) and n < 200:
        return -_EULER_GAMMA + sum(1.0 / i for i in range(1, int(n)))
    y = n + 6.0
    inv2 = 1.0 / (y * y)
    series = (math.log(y) - 0.5 / y
              - inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 / 132)))))
    return series - sum(1.0 / (n + i) for i in range(6))


def md5_hex(*parts: Column | str) -> Column:
    """Lower-case hex md5 of the parts joined by ':' (strings or columns)."""
    cols = [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def md5_prefix_int(text_md5: Column, digits: int = 7) -> Column:
    """Integer value of the first hex digits of an md5 string."""
    return F.conv(F.substring(text_md5, 1, digits), 16, 10).cast("bigint")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or 0 when den is 0 (F1 of a split with no positives)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour containing an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / F.lit(3600)) * F.lit(3600))
