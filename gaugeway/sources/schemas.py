"""Schemas of input records and tables, mapping column names to SQL types in file order."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Columns = Mapping[str, str]

READING_SCHEMA = {
    "resid": "string",
    "read_date": "string",
    "read_time": "string",
    "hz": "double",
    "disp": "double",
    "flow": "double",
    "sedppm": "double",
    "psi": "double",
    "chlppm": "double",
}

VENDOR_SCHEMA = {
    "resid": "string",
    "pump_type": "string",
    "purchase_date": "string",
    "service_date": "string",
    "vendor": "string",
    "latitude": "double",
    "longitude": "double",
}

VISIT_SCHEMA = {
    "resid": "string",
    "event_date": "string",
    "technician": "string",
    "description": "string",
}

FLIGHT_SCHEMA = {
    "dofm": "string",
    "dofw": "string",
    "carrier": "string",
    "tailnum": "string",
    "flnum": "int",
    "org_id": "bigint",
    "origin": "string",
    "dest_id": "bigint",
    "dest": "string",
    "crsdeptime": "double",
    "deptime": "double",
    "depdelaymins": "double",
    "crsarrtime": "double",
    "arrtime": "double",
    "arrdelay": "double",
    "crselapsedtime": "double",
    "dist": "int",
}

LINE_SCHEMA = {"line_id": "bigint", "line": "string"}

TABLE_SCHEMAS = {
    "sensor_readings": {**READING_SCHEMA, "delivery": "int"},
    "sensor_lines": LINE_SCHEMA,
    "pump_vendors": VENDOR_SCHEMA,
    "pump_maintenance": VISIT_SCHEMA,
    "flights": FLIGHT_SCHEMA,
    "flight_lines": LINE_SCHEMA,
    "airfields": {"airfield_id": "bigint", "airfield_name": "string"},
    "air_routes": {"src": "bigint", "dst": "bigint", "distance": "int"},
    "ratings": {
        "user_id": "bigint",
        "movie_id": "bigint",
        "rating": "float",
        "rated_at": "bigint",
    },
    "predictions": {"user_id": "bigint", "movie_id": "bigint", "prediction": "double"},
    "movies": {"movie_id": "bigint", "title": "string", "genres": "string"},
    "viewers": {
        "user_id": "bigint",
        "gender": "string",
        "age": "int",
        "occupation": "int",
        "zip": "string",
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
}


def to_ddl(columns: Columns) -> str:
    """Format ``columns`` as a DDL schema string."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in columns.items())


def enforce_schema(df: DataFrame, columns: Columns) -> DataFrame:
    """Validate ``df`` against ``columns``, then select and cast its columns to match.

    Column names are matched case-insensitively. A missing column raises ValueError; an
    incompatible type, such as a string for a numeric column, raises Spark's AnalysisException.
    """
    actual_columns = {name.lower() for name in df.columns}
    missing_columns = [name for name in columns if name.lower() not in actual_columns]
    if missing_columns:
        raise ValueError(f"missing columns: {', '.join(missing_columns)}")
    return df.to(StructType.fromDDL(to_ddl(columns)))
