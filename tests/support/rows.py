"""Builders for test rows. All names and addresses are synthetic."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from sparkroster.sources.schemas import TABLE_SCHEMAS

Record = dict[str, Any]

NAN = float("nan")
INFINITY = float("inf")
BASE_TIMESTAMP = datetime(2026, 1, 1, tzinfo=timezone.utc)


def at(**offset: float) -> datetime:
    """Return `BASE_TIMESTAMP` plus an offset given as `timedelta` keyword arguments."""
    return BASE_TIMESTAMP + timedelta(**offset)


def make_employee(
    id: int | None,
    department: str | None = "Sales",
    location: str | None = "NYC",
    **columns,
) -> Record:
    """Build an employee record with valid defaults, overridden by `columns`."""
    return {
        "id": id,
        "name": f"Person {id}",
        "age": 30,
        "salary": 60_000.0,
        "is_active": True,
        "join_date": date(2022, 3, 4),
        "last_login": at(days=-10),
        "rating": Decimal("3.50"),
        "skills": ["SQL"],
        "metadata": {"department": department, "level": "3", "location": location},
        "address": {"street": "1 Elm St", "city": "Springfield", "zip_code": "01234"},
        "bonus": 1000.0,
        "projects_completed": 10,
        "satisfaction_score": 6.0,
        **columns,
    }


def upsert(change_id: int, day: float, id: int | None, **columns) -> Record:
    """Build an upsert change event containing a full employee record."""
    header = {
        "change_id": change_id,
        "changed_at": at(days=day),
        "change_type": "upsert",
    }
    return {**header, **make_employee(id, **columns)}


def delete(change_id: int, day: float, id: int | None) -> Record:
    """Build a delete change event for an employee ID."""
    return {
        "change_id": change_id,
        "changed_at": at(days=day),
        "change_type": "delete",
        "id": id,
    }


def make_login(
    login_id: int, employee_id: int | None, minute: float, **columns
) -> Record:
    """Build a login event `minute` minutes after `BASE_TIMESTAMP`, with no ingestion delay."""
    return {
        "login_id": login_id,
        "employee_id": employee_id,
        "login_at": at(minutes=minute),
        "received_at": at(minutes=minute),
        "office_code": "NYC",
        **columns,
    }


def create_dataframe(
    spark: SparkSession, rows: Sequence[Record], table: str = "employees"
) -> DataFrame:
    """Create a DataFrame with the named table's schema, filling missing columns with null."""
    return spark.createDataFrame(_to_arrow_table(rows, table), TABLE_SCHEMAS[table])


def add_table_file(
    data_dir: Path, table: str, rows: Sequence[Record], file_name: str | None = None
) -> None:
    """Write the rows as an additional Parquet file in the table's directory."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_name = file_name or f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_to_arrow_table(rows, table), table_dir / file_name)


def write_data_folder(
    data_dir: Path, files: int = 1, **tables: Sequence[Record]
) -> str:
    """Write each table round-robin across `files` files. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        for index in range(files):
            add_table_file(data_dir, table, tables.get(table, [])[index::files])
    return str(data_dir)


def _to_arrow_table(rows: Sequence[Record], table: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))
