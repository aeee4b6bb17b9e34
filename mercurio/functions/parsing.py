"""Read text as typed values without failing: what is no value of the type becomes NULL."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import DECIMAL_NUMBER, WHOLE_NUMBER, stripped

ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
ISO_TIME = ISO_DATE[:-1] + "[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def parse_timestamp(text: Column | str, formats: Sequence[str] = ()) -> Column:
    """The first reading that succeeds: ISO date or time, then ``formats`` in turn.  Days must exist in the calendar."""
    c = stripped(text)
    iso = F.when(c.rlike(ISO_DATE) | c.rlike(ISO_TIME), c.try_cast("timestamp"))
    return F.coalesce(iso, *[F.try_to_timestamp(c, F.lit(f)) for f in formats])


def typed_value(text: Column | str, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``, else NULL.  Decimals may not lose digits."""
    c = stripped(text)
    if isinstance(kind, T.StringType):
        return F.col(text) if isinstance(text, str) else text
    if isinstance(kind, T.IntegralType):
        return F.when(c.rlike(WHOLE_NUMBER), c.try_cast(kind))
    if isinstance(kind, T.DecimalType):
        number = F.when(c.rlike(DECIMAL_NUMBER), c.try_cast(kind))
        return F.when(number == c.try_cast("decimal(38,18)"), number)
    if isinstance(kind, T.DateType):
        return F.when(c.rlike(ISO_DATE), c.try_cast("date"))
    if isinstance(kind, T.TimestampType):
        return parse_timestamp(c)
    return c.try_cast(kind)
