"""DuckDB equivalents of the column functions, shared by the reference SQL queries."""

INTEGER_PATTERN = r"[+-]?[0-9]+"
DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Splits the CSV string in ``line`` into a list of unquoted fields.
CSV_FIELDS = """list_transform(
    regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda x: CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END)"""


def parse_number_sql(expr: str, type_name: str) -> str:
    pattern = INTEGER_PATTERN if type_name in ("int", "bigint") else DECIMAL_PATTERN
    return (
        f"CASE WHEN regexp_full_match({expr}, ' *{pattern} *') "
        f"THEN try_cast(trim({expr}) AS {type_name}) END"
    )


def day(expr: str) -> str:
    iso_date = rf"regexp_replace({expr}, '(\d+)/(\d+)/(\d+)', '20\3-\1-\2')"
    is_well_formed = rf"regexp_full_match({expr}, '\d\d?/\d\d?/\d\d')"
    return f"CASE WHEN {is_well_formed} THEN try_cast({iso_date} AS DATE) END"


def parse_timestamp_sql(date_expr: str, time_expr: str) -> str:
    minutes = f"try_cast(split_part({time_expr}, ':', 1) AS INT) * 60 + try_cast({time_expr}[-2:] AS INT)"
    return (
        rf"CASE WHEN regexp_full_match({time_expr}, '([01]?\d|2[0-3]):[0-5]\d') "
        f"THEN ({day(date_expr)})::TIMESTAMP + to_minutes({minutes}) END"
    )


def typed_fields_sql(
    columns: dict[str, str | None], empty_is_null: bool = False
) -> str:
    """Build a SELECT list that casts and aliases the elements of the list column ``f``."""
    select_exprs = []
    for position, (name, type_name) in enumerate(columns.items(), start=1):
        field_expr = f"nullif(f[{position}], '')" if empty_is_null else f"f[{position}]"
        if type_name:
            typed_expr = (
                field_expr
                if type_name == "string"
                else parse_number_sql(field_expr, type_name)
            )
            select_exprs.append(f"{typed_expr} AS {name}")
    return ", ".join(select_exprs)
