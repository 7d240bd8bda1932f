"""Row numbering, display formatting and HTML rendering for report tables."""

from collections.abc import Mapping, Sequence
from html import escape

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tarebook.functions.text import escape_html, format_plain_number
from tarebook.operators.ordering import in_order, row_number

TABLE_END = "</tbody>\n</table>"

_ROWS_PER_BLOCK = 1000


def order_report_rows(
    df: DataFrame,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Add a 1-based `row_no` for the display order within each group. Strings sort by code point.

    `max_group_size` is an upper bound on the number of rows per group, if known.
    """
    other_cols = [column for column in df.columns if column not in partition_by]
    numbered_df = in_order(
        df, partition_by, order_by, max_group_size, row_no=row_number()
    )
    return numbered_df.selectExpr(*partition_by, "row_no", *other_cols)


def label_columns(df: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Select the columns in `headers`, in order, and rename each to its header."""
    return df.select(*(F.col(name).alias(header) for name, header in headers.items()))


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls with 0 in the given columns."""
    return df.withColumns({name: F.expr(f"coalesce({name}, 0)") for name in columns})


def blank_zeros(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format any numeric `columns` as strings, with '' for zero. The string '0' is unchanged."""
    return df.withColumns(
        {
            name: F.when(F.expr(f"{name} = 0"), "").otherwise(format_plain_number(name))
            for name in _numeric_columns(df, columns)
        }
    )


def blank_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Format the given columns as strings, with '' for null."""
    numeric_cols = _numeric_columns(df, columns)
    return df.withColumns(
        {
            name: F.coalesce(
                format_plain_number(name) if name in numeric_cols else name, F.lit("")
            )
            for name in columns
        }
    )


def table_start(headers: Sequence[str]) -> str:
    """Return a table's opening HTML, including the header row."""
    cells = "".join(f"<th>{escape(header, quote=False)}</th>" for header in headers)
    return f"<table>\n<thead><tr>{cells}</tr></thead>\n<tbody>"


def html_row(columns: Sequence[str]) -> Column:
    """Render string columns as a `<tr>`, trimmed and escaped. Null values produce no cell."""
    open_tag = F.lit("<td>")
    close_tag = F.lit("</td>")
    cells = [
        F.concat(open_tag, escape_html(f"trim({column})"), close_tag)
        for column in columns
    ]
    return F.concat_ws("", F.lit("<tr>"), *cells, F.lit("</tr>"))


def html_rows(columns: Sequence[str], order_col: str = "row_no") -> Column:
    """Aggregate a group's rows into HTML sorted by `order_col`, skipping rows where it is null."""
    return _concat_in_order(html_row(columns), order_col)


def html_bodies(
    df: DataFrame, group_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the `row_count` and rendered HTML `rows` for each group of a numbered table.

    Blocks of rows are sorted and rendered in parallel. A group's final task only concatenates them.
    """
    block = F.expr(f"row_no DIV {_ROWS_PER_BLOCK} AS block")
    return (
        df.groupBy(*group_by, block)
        .agg(F.expr("count(*) AS row_count"), html_rows(columns).alias("rows"))
        .groupBy(*group_by)
        .agg(
            F.expr("sum(row_count) AS row_count"),
            _concat_in_order(F.col("rows"), "block").alias("rows"),
        )
    )


def html_table(start_html: Column, rows_html: Column) -> Column:
    """Build a table from `table_start` and `html_rows`. A null `rows_html` gives an empty table."""
    return F.concat_ws("\n", start_html, rows_html, F.lit(TABLE_END))


def render_html_tables(
    df: DataFrame, group_by: Sequence[str], headers: Mapping[str, str]
) -> DataFrame:
    """Render one `html` table, with its `row_count`, per group of numbered, formatted rows."""
    start_html = F.lit(table_start(list(headers.values())))
    bodies_df = html_bodies(df, group_by, list(headers))
    return bodies_df.select(
        *group_by, "row_count", html_table(start_html, F.col("rows")).alias("html")
    )


def _concat_in_order(lines: Column, order_col: str) -> Column:
    indexed_lines = F.when(
        F.col(order_col).isNotNull(), F.struct(order_col, lines.alias("line"))
    )
    return F.array_join(F.sort_array(F.collect_list(indexed_lines))["line"], "\n")


def _numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [
        name for name in columns if isinstance(df.schema[name].dataType, NumericType)
    ]
