"""Casting and aggregation of quantities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarebook.schema import BAGGED, BULK, QUANTITY_TYPE, QUANTITY_SUM_TYPE

# Planned quantity for bagged shipments, net weight for bulk, and null for other divisions.
DELIVERED_QTY = (
    f"CASE division WHEN '{BAGGED}' THEN planned_qty WHEN '{BULK}' THEN net_weight END"
)

_NUMBER_PATTERN = r"^\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*\z"


def coerce_numeric(column: str) -> Column:
    """Cast a string to a quantity, rounding half away from zero; null if invalid or on overflow."""
    # Rescaling a value such as 1e-999999999 would stall a task. An exponent far larger than the
    # digit count can only give 0 or overflow, so short-circuit the cast.
    abs_exponent = rf"try_cast(regexp_extract({column}, r'[eE][+-]?(\d+)') AS DOUBLE)"
    return F.expr(f"""CASE WHEN {column} NOT RLIKE r'{_NUMBER_PATTERN}' THEN NULL
                 WHEN {abs_exponent} > length({column}) + 18
                 THEN if({column} RLIKE '[eE]-|^[^1-9]*[eE]', CAST(0 AS {QUANTITY_TYPE}), NULL)
                 ELSE try_cast({column} AS {QUANTITY_TYPE}) END""")


def cast_exact_integer(column: str, strict: bool = False) -> Column:
    """Cast to BIGINT without rounding. Fractional values become null, or raise if `strict`."""
    on_fraction = (
        f"raise_error(concat('Not a whole number: ', {column}))" if strict else "NULL"
    )
    return F.expr(f"if({column} % 1 <> 0, {on_fraction}, CAST({column} AS BIGINT))")


def sum_quantity(quantity: str, where: str = "true") -> Column:
    """Return the exact sum of a quantity over rows matching `where`, or 0 if it has no values."""
    return F.expr(
        f"CAST(coalesce(sum(if({where}, {quantity}, NULL)), 0) AS {QUANTITY_SUM_TYPE})"
    )


def safe_divide(numerator: str, denominator: str) -> Column:
    """Divide as doubles, returning null if the denominator is 0."""
    return F.expr(f"try_divide(double({numerator}), double({denominator}))")
