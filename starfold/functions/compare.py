"""Comparison rules the warehouse applies to text and money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, StringType

# The location type name that marks an ATM, compared ignoring case and trailing blanks.
ATM_TYPE_NAME = "ATM"


def is_atm_name(name: Column) -> Column:
    """True when a location type name means ATM.

    Trailing blanks are dropped and case is ignored, so 'ATM', 'atm ' and 'Atm' match; leading
    blanks, other words ('ATM Kiosk') and full-width letters do not. NULL gives false.
    """
    return F.coalesce(F.upper(F.rtrim(name)) == F.lit(ATM_TYPE_NAME), F.lit(False))


def text_differs(a: Column, b: Column) -> Column:
    """Type 1 change test: NULL counts as empty text; case and blanks are significant."""
    return F.coalesce(a, F.lit("")) != F.coalesce(b, F.lit(""))


def amount_differs(a: Column, b: Column) -> Column:
    """Type 2 change test on money: NULL counts as 0."""
    zero = F.lit(0).cast("decimal(18,2)")
    return F.coalesce(a, zero) != F.coalesce(b, zero)


def value_differs(a: Column, b: Column, dtype: DataType) -> Column:
    """Change test by type: NULL counts as empty text or as 0; a date differs from NULL."""
    if isinstance(dtype, DateType):
        return ~a.eqNullSafe(b)
    blank = F.lit("") if isinstance(dtype, StringType) else F.lit(0).cast(dtype)
    return F.coalesce(a, blank) != F.coalesce(b, blank)
