"""Helpers for building small test inputs and querying them with DuckDB."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartlens.operators.events import flatten_events
from cartlens.queries.duckdb_sql import standalone_sql
from cartlens.queries.inputs import SEASON, TABLES
from cartlens.sources.schemas import EVENT_SCHEMA


def to_timestamp_micros(day: str, clock: str) -> int:
    """Convert a ``yyyyMMdd`` date and an ``HH:MM`` UTC time to epoch microseconds."""
    utc_datetime = datetime.strptime(f"{day} {clock}", "%Y%m%d %H:%M").replace(
        tzinfo=timezone.utc
    )
    return int(utc_datetime.timestamp()) * 1_000_000


def make_session_param(int_value: int | None, string_value: str | None = None) -> dict:
    return {
        "key": "ga_session_id",
        "value": {"int_value": int_value, "string_value": string_value},
    }


def make_event(
    day: str,
    name: str | None = "page_view",
    user: str | None = "A",
    session: int | None = 1,
    clock: str = "12:00",
    device: str | None = "desktop",
    via: tuple[str | None, str | None] = ("search", "organic"),
    order: str | None = None,
    amount: float | None = None,
    **overrides: object,
) -> dict:
    """Build a nested event record. ``overrides`` replace entire top-level columns."""
    return {
        "event_date": day,
        "event_timestamp": to_timestamp_micros(day, clock),
        "event_name": name,
        "user_pseudo_id": user,
        "event_params": [] if session is None else [make_session_param(session)],
        "device": {"category": device},
        "traffic_source": dict(zip(("source", "medium"), via)),
        "ecommerce": {"transaction_id": order, "purchase_revenue": amount},
        **overrides,
    }


def create_arrow_table(rows: Sequence[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        create_arrow_table(
            [dict(zip(struct_type.names, row)) for row in rows], struct_type
        )
    )


def create_events_df(spark: SparkSession, events: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(events, EVENT_SCHEMA))


def create_flat_events_df(
    spark: SparkSession, events: Sequence[Mapping], keep: Sequence[str] = ()
) -> DataFrame:
    return flatten_events(create_events_df(spark, events), SEASON, keep)


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to ``data_dir`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def get_sql_rows(
    data_dir: str, statement_name: str, query: str = "SELECT * FROM result"
) -> list[tuple]:
    """Register the named library statement as the view ``result`` and return the rows of ``query``."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        connection.execute(f"CREATE VIEW result AS {standalone_sql(statement_name)}")
        return connection.sql(query).fetchall()


def get_sql_columns(data_dir: str, statement_name: str) -> list[tuple[str, str]]:
    """Return the column names and Spark type names of the named library statement."""
    duckdb_to_spark_types = {"VARCHAR": "string", "INTEGER": "int"}
    schema_rows = get_sql_rows(
        data_dir,
        statement_name,
        "SELECT column_name, column_type FROM (DESCRIBE result)",
    )
    return [
        (column, duckdb_to_spark_types.get(data_type, data_type.lower()))
        for column, data_type in schema_rows
    ]
