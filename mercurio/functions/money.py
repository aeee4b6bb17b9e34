"""Money measures of an order line, kept in exact decimal arithmetic.

``discount_amount`` is an amount, not a rate.  Sums are widened to
``decimal(38,2)`` so totals over any number of lines stay exact; doubles
appear only where a statistic needs them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_SUM = "decimal(38,2)"
MARGIN_RATE = "0.3"  # share of the pre-shipping line value booked as margin


def line_gross() -> Column:
    """quantity x unit_price; NULL when either is NULL."""
    return F.col("quantity") * F.col("unit_price")


def line_net() -> Column:
    """Gross less discount plus tax and shipping: what the customer pays for the line."""
    return line_gross() - F.col("discount_amount") + F.col("tax_amount") + F.col("shipping_cost")


def fact_net() -> Column:
    """The warehouse's net measure, written in its own term order (same value as ``line_net``)."""
    return line_gross() - F.col("discount_amount") + F.col("shipping_cost") + F.col("tax_amount")


def line_margin() -> Column:
    """(gross - discount - shipping) x 0.3, exact."""
    return (line_gross() - F.col("discount_amount") - F.col("shipping_cost")) * F.lit(MARGIN_RATE).cast("decimal(1,1)")
