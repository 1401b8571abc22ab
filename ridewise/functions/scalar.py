"""Scalar Column functions used by the car-sharing features.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation.  Missing-value rules: a comparison with a missing value is
false, a division by zero gives null, and ``NaN`` is treated as missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """``NaN`` becomes null, so that aggregates skip it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def safe_divide(num: ColumnOrName, den: ColumnOrName) -> Column:
    """``num / den`` as a double, null when the divisor is 0 or missing (never inf or NaN)."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)


def is_true(cond: Column) -> Column:
    """A predicate where a missing operand counts as false."""
    return F.coalesce(cond, F.lit(False))


# A repair timestamp as written: four-digit year, one- or two-digit month, day and
# hour, two-digit minutes; '-' between date fields, one space, ':' before minutes.
REPAIR_TS_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{2})\z"


def parse_timestamp(c: ColumnOrName, pattern: str = REPAIR_TS_PATTERN) -> Column:
    """Parse ``year-month-day hour:minute`` text with unpadded fields into a naive timestamp.

    Text that does not match the layout exactly, or names an impossible date or time,
    becomes null; there is no time-zone shift.
    """
    c = _col(c)
    part = [F.regexp_extract(c, pattern, i) for i in range(1, 6)]
    ok = c.rlike(pattern)
    return F.when(
        is_true(ok),
        F.try_make_timestamp_ntz(*[p.cast("int") for p in part], F.lit(0)),
    ).cast("timestamp_ntz")


# A ride date as written: zero-padded ISO year-month-day.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"


def parse_iso_date(c: ColumnOrName) -> Column:
    """``YYYY-MM-DD`` text to a date; anything else (or an impossible date) is null."""
    c = _col(c)
    return F.when(is_true(c.rlike(ISO_DATE_PATTERN)), F.try_to_date(c, "yyyy-MM-dd"))


def distance_delta(speed: ColumnOrName = "speed_avg", duration: ColumnOrName = "ride_duration",
                   distance: ColumnOrName = "distance") -> Column:
    """``speed * duration - distance``, deliberately without unit conversion."""
    return _col(speed) * _col(duration) - _col(distance)


def signed_log(c: ColumnOrName) -> Column:
    """``ln(|x|) * sign(x)``; null at 0.  Not ``log1p``: the sign flips when ``|x| < 1``."""
    c = _col(c)
    return F.when(c != 0, F.log(F.abs(c)) * F.signum(c))


def threshold_label(c: ColumnOrName, cut: float = 30, above: str = "more_30",
                    otherwise: str = "no_more_30") -> Column:
    """``above`` when ``x > cut``, else ``otherwise`` (a missing value is not above)."""
    return F.when(is_true(_col(c) > cut), F.lit(above)).otherwise(F.lit(otherwise))


def adjust_price(cost: ColumnOrName = "ride_cost", rating: ColumnOrName = "rating",
                 speed_max: ColumnOrName = "speed_max", rating_cut: float = 6,
                 speed_cut: float = 120, discount: float = 0.95, surcharge: float = 1.05) -> Column:
    """Discount good, calm rides (rating above 6 and top speed below 120), surcharge the rest.

    The result is truncated toward zero to a whole number; a null condition operand
    takes the surcharge branch.
    """
    good = is_true((_col(rating) > rating_cut) & (_col(speed_max) < speed_cut))
    price = F.when(good, _col(cost) * discount).otherwise(_col(cost) * surcharge)
    return price.cast("long")


def round_half_even(c: ColumnOrName, digits: int = 2) -> Column:
    """Round the scaled double half to even, as NumPy's ``round`` does."""
    scale = 10.0 ** digits
    return F.rint(_col(c) * scale) / scale


def squared_radius(x: ColumnOrName = "feature_1", y: ColumnOrName = "feature_2") -> Column:
    return _col(x) * _col(x) + _col(y) * _col(y)


def radial_feature(x: ColumnOrName = "feature_1", y: ColumnOrName = "feature_2",
                   digits: int = 2) -> Column:
    """Distance from the origin, rounded half to even to ``digits`` places."""
    return round_half_even(F.sqrt(squared_radius(x, y)), digits)


def threshold_flag(c: ColumnOrName, op: str, cut: float) -> Column:
    """Boolean ``c <op> cut`` where a missing value gives false."""
    c = _col(c)
    ops = {"<": c < cut, "<=": c <= cut, ">": c > cut, ">=": c >= cut, "==": c == cut, "!=": c != cut}
    return is_true(ops[op])


def rule_classify(conditions: list[Column]) -> Column:
    """1 when every condition holds (missing counts as false), else 0."""
    cond = F.lit(True)
    for c in conditions:
        cond = cond & is_true(c)
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def sigmoid(c: ColumnOrName) -> Column:
    """Logistic function, written so a large negative score gives 0 instead of inf/inf."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-_col(c)))


def logit_to_class(c: ColumnOrName, cut: float = 0.5) -> Column:
    """Class 1 when the sigmoid of the raw score is strictly above ``cut``."""
    return F.when(is_true(sigmoid(c) > cut), F.lit(1)).otherwise(F.lit(0))


def log_odds(p: float) -> float:
    return math.log(p / (1.0 - p))
