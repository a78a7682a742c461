"""Type inference for headerless CSV, with value counts that explain each inferred type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.functions.fields import split_csv_line
from gaugeway.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN, is_full_match
from gaugeway.plans.reuse import with_column_no_pushdown
from gaugeway.sources.schemas import Columns

# Ordered from narrowest to widest: each type can hold the values of those before it.
TYPE_WIDENING_ORDER = ["int", "bigint", "double", "string"]


def infer_types(lines: DataFrame, expected_schema: Columns) -> DataFrame:
    """Infer each field's narrowest type and check its compatibility with ``expected_schema``.

    Returns one row per field, including value counts by kind. All lines with exactly the expected
    field count are used, without sampling. A field with no values is inferred as string.
    """
    value = F.col("value")
    integer_kind = (
        F.when(value.try_cast("int").isNotNull(), "int")
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("huge")
    )
    value_kind = (
        F.when(value == "", "empty")
        .when(is_full_match(value, INTEGER_PATTERN), integer_kind)
        .when(is_full_match(value, DECIMAL_PATTERN), "decimal")
        .otherwise("other")
    )
    classified_df = (
        with_column_no_pushdown(lines, "fields", split_csv_line(F.col("line")))
        .filter(F.size("fields") == len(expected_schema))
        .select(F.posexplode("fields").alias("place", "value"))
        .select("place", value_kind.alias("kind"))
    )
    all_positions_df = lines.sparkSession.range(
        0, len(expected_schema), numPartitions=1
    ).select(F.col("id").cast("int").alias("place"), F.lit("none").alias("kind"))

    def count_by_kind(*kinds):
        return F.count_if(F.col("kind").isin(*kinds))

    integer_count = count_by_kind("int", "bigint", "huge")
    inferred_type = (
        F.when(
            (count_by_kind("other") > 0)
            | (integer_count + count_by_kind("decimal") == 0),
            "string",
        )
        .when(count_by_kind("decimal", "huge") > 0, "double")
        .when(count_by_kind("bigint") > 0, "bigint")
        .otherwise("int")
    )
    position = F.col("place")
    max_type_rank = F.lit(
        [
            TYPE_WIDENING_ORDER.index(type_name) + 1
            for type_name in expected_schema.values()
        ]
    )[position]
    return (
        classified_df.unionByName(all_positions_df)
        .groupBy("place")
        .agg(
            (position + 1).alias("field_no"),
            F.lit(list(expected_schema))[position].alias("column_name"),
            count_by_kind("empty").alias("empty_values"),
            integer_count.alias("whole_values"),
            count_by_kind("decimal").alias("decimal_values"),
            count_by_kind("other").alias("other_values"),
            inferred_type.alias("inferred_type"),
            (
                F.array_position(F.lit(TYPE_WIDENING_ORDER), inferred_type)
                <= max_type_rank
            ).alias("fits"),
        )
        .drop("place")
    )
