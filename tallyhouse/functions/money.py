"""Invoice line amount calculations and exact decimal sums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    raise_error,
    when,
)

from tallyhouse.functions.numbers import is_finite


def to_the_cent(amount: Column) -> Column:
    """Round to two decimals, with ties away from zero; return null for non-finite values.

    Rounding to eight decimals first removes floating-point error, so that 3 x 0.335 is treated
    as exactly 1.005.
    """
    return when(is_finite(amount), F.round(F.round(amount, 8), 2))


def gross_amount(quantity: Column, price: Column) -> Column:
    """Return the line amount before discount."""
    return to_the_cent(quantity * price)


def net_amount(quantity: Column, price: Column, discount: Column) -> Column:
    """Return the line amount after discount, or null if the discount is null."""
    return to_the_cent(_discounted_amount(quantity, price, discount))


def total_amount(
    quantity: Column, price: Column, discount: Column, shipping: Column
) -> Column:
    """Return the discounted amount plus any shipping, rounding only the final result to cents."""
    return to_the_cent(
        _discounted_amount(quantity, price, discount) + coalesce(shipping, lit(0.0))
    )


def _discounted_amount(quantity: Column, price: Column, discount: Column) -> Column:
    return quantity * price * (1 - discount)


def exact_sum(
    amount: str, only: Column | None = None, owner: str | None = None
) -> Column:
    """Sum an amount column as a decimal, returning 0 if there are no values.

    Summing doubles would make the last cent depend on partitioning. `only` is an optional row
    filter. An amount with more than 36 integer digits fails the job with an error that reports
    the column name and value, along with those of `owner`, an optional column that identifies
    the offending row.
    """
    value = col(amount)
    column_names = filter(None, (owner, amount))
    error_details = (
        concat(lit(f"{name} = "), col(name).cast("string")) for name in column_names
    )
    error_message = concat(
        lit("cannot add up the line with "), concat_ws(" and ", *error_details)
    )
    decimal_value = coalesce(
        value.try_cast("decimal(38,2)"),
        when(value.isNotNull(), raise_error(error_message)),
    )
    return coalesce(
        F.sum(decimal_value if only is None else when(only, decimal_value)), lit(0)
    )


def money_sum(
    amount: str, only: Column | None = None, owner: str | None = None
) -> Column:
    """Return `exact_sum` cast to double, for final metrics that are not aggregated further."""
    return exact_sum(amount, only, owner).cast("double")
