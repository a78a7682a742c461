"""Dictionary encoding for categorical features. Dictionaries are DataFrames, so cardinality is unbounded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeway.operators.joins import lookup_join
from gaugeway.operators.ranking import with_row_number

DICTIONARY_SCHEMA = {"feature": "string", "category": "string", "category_index": "int"}
UNSEEN_INDEX = -1


def build_dictionaries(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build a table of ``feature``, ``category`` and ``category_index`` in one pass over ``df``.

    Each feature's distinct non-null values are indexed from 0 in code point order.
    """
    categories_df = (
        df.unpivot([], list(features), "feature", "category").dropna().distinct()
    )
    numbered_df = with_row_number(categories_df, ["feature", "category"])
    offsets = dict(numbered_df.groupBy("feature").min("place").take(len(features)))
    offset_map = F.map_from_arrays(
        F.lit(list(features)), F.lit([offsets.get(feature, 0) for feature in features])
    )
    index = (F.col("place") - offset_map[F.col("feature")]).cast("int")
    return numbered_df.select("feature", "category", index.alias("category_index"))


def get_dictionary_sizes(
    dictionaries_df: DataFrame, features: Sequence[str]
) -> dict[str, int]:
    """Return the number of categories per feature, omitting features that have none."""
    sizes_df = (
        dictionaries_df.filter(F.col("feature").isin(*features))
        .groupBy("feature")
        .count()
    )
    return dict(sizes_df.take(len(features)))


def encode(
    df: DataFrame, dictionaries_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replace each feature value with its index. Null and unknown values map to `UNSEEN_INDEX`."""
    encoded_df = df
    for feature in features:
        lookup_df = dictionaries_df.filter(F.col("feature") == feature).select(
            F.col("category").alias(feature), "category_index"
        )
        encoded_df = (
            lookup_join(encoded_df, lookup_df, [feature], "left", counted_on=df)
            .withColumn(feature, F.coalesce("category_index", F.lit(UNSEEN_INDEX)))
            .select(*df.columns)
        )
    return encoded_df
