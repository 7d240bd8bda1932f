"""Helpers for building test data and comparing query results."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tarebook.schema import QUANTITY_FIELDS, SCHEMAS
from tarebook.sources.feed import FEED_KEYS


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` in a local session and return the total size of the new shuffle files."""
    local_dirs = (
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    total_bytes = 0
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            total_bytes += file.stat().st_size
    return total_bytes


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or mappings, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    """Build a DataFrame. `schema` is either a DDL string or the name of an input table."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def shipment(
    number: str | None = "1",
    planned: str | None = "20240305 060000",
    entered: str | None = None,
    left: str | None = None,
    **fields: object,
) -> dict:
    """Build a shipment row. Each timestamp is a date and a time separated by a space."""
    row = {
        "shipment_no": number,
        "plant": "1000",
        "material_description": "M",
        **fields,
    }
    for step, timestamp in (
        ("planning", planned),
        ("weighin", entered),
        ("weighout", left),
    ):
        if timestamp is not None:
            row[f"{step}_date"], row[f"{step}_time"] = timestamp.split(" ")
    quantities = {
        f: Decimal(str(row[f])) for f in QUANTITY_FIELDS if row.get(f) is not None
    }
    return row | quantities


def make_change(
    change_id: int, number: str | None = "1", deleted: bool = False, **fields: object
) -> dict:
    """Build a change record. Timestamps increase with `change_id` unless set in `fields`."""
    timestamp = datetime(2024, 3, 5, 12, change_id // 60, change_id % 60)
    defaults = {"received_at": timestamp, "modifiedon": str(timestamp)}
    return shipment(number, change_id=change_id, deleted=deleted, **(defaults | fields))


def body(*shipments: Mapping) -> str:
    """Serialize shipments as the JSON body of a feed response."""
    records = [
        {key: row.get(field) for field, key in FEED_KEYS.items()} for row in shipments
    ]
    return json.dumps(records, default=str)


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, ignoring floating-point noise when ordering."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    arrow_table = arrow_table.select(columns) if columns else arrow_table

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(
        zip(*(column.to_pylist() for column in arrow_table.columns)), key=sort_key
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the SQL result."""
    actual = result_df.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(collect_sorted_rows(actual), collect_sorted_rows(expected)):
        assert got == wanted or all(map(_is_close, got, wanted)), f"{got} != {wanted}"


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
