"""Display formatting and name normalisation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarebook.schema import QUANTITY_SUM_TYPE


def format_plain_number(column: str) -> Column:
    """Format a number without thousands separators or trailing fractional zeros: 39.5, 20, 0.25."""
    decimal_str = f"string(CAST({column} AS {QUANTITY_SUM_TYPE}))"
    return F.expr(f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {decimal_str}))")


def escape_html(column: str) -> Column:
    """Escape `&`, `<` and `>` for use in HTML element content."""
    return F.expr(
        f"replace(replace(replace({column}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
    )


def normalise_name(column: str) -> Column:
    """Lowercase a name, collapse repeated spaces and trim it."""
    return F.expr(f"trim(regexp_replace(lower({column}), ' +', ' '))")
