"""Schemas for the input tables. Every field is nullable."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def concat_schemas(*schemas: StructType) -> StructType:
    """Concatenate the fields of the given schemas into one schema."""
    return StructType([field for schema in schemas for field in schema])


EMPLOYEES_SCHEMA = build_schema(
    id=LongType(),
    name=StringType(),
    age=IntegerType(),
    salary=FloatType(),
    is_active=BooleanType(),
    join_date=DateType(),
    last_login=TimestampType(),
    rating=DecimalType(10, 2),
    skills=ArrayType(StringType()),
    metadata=MapType(StringType(), StringType()),
    address=build_schema(street=StringType(), city=StringType(), zip_code=StringType()),
    bonus=FloatType(),
    projects_completed=IntegerType(),
    satisfaction_score=FloatType(),
)
EMPLOYEE_COLUMNS = tuple(EMPLOYEES_SCHEMA.names)

EMPLOYEE_EXTRACT_SCHEMA = build_schema(
    id=LongType(),
    name=StringType(),
    age=IntegerType(),
    salary=FloatType(),
    is_active=BooleanType(),
    join_date=StringType(),
    department=StringType(),
)

EMPLOYEE_CHANGES_SCHEMA = concat_schemas(
    build_schema(
        change_id=LongType(), changed_at=TimestampType(), change_type=StringType()
    ),
    EMPLOYEES_SCHEMA,
)

LOGIN_EVENTS_SCHEMA = build_schema(
    login_id=LongType(),
    employee_id=LongType(),
    login_at=TimestampType(),
    received_at=TimestampType(),
    office_code=StringType(),
)

MENTOR_LINKS_SCHEMA = build_schema(
    link_id=LongType(),
    mentee_id=LongType(),
    mentor_id=LongType(),
    started_on=DateType(),
    ended_on=DateType(),
)

JOURNAL_LINES_SCHEMA = build_schema(
    run_id=LongType(),
    line_no=IntegerType(),
    feed=StringType(),
    line_text=StringType(),
)

OFFICES_SCHEMA = build_schema(
    office_code=StringType(),
    office_city=StringType(),
    territory=StringType(),
    utc_offset_minutes=IntegerType(),
)

TABLE_SCHEMAS = {
    "employees": EMPLOYEES_SCHEMA,
    "employee_extract": EMPLOYEE_EXTRACT_SCHEMA,
    "employee_changes": EMPLOYEE_CHANGES_SCHEMA,
    "login_events": LOGIN_EVENTS_SCHEMA,
    "mentor_links": MENTOR_LINKS_SCHEMA,
    "journal_lines": JOURNAL_LINES_SCHEMA,
    "offices": OFFICES_SCHEMA,
}
