"""Build the star schema's dimension and fact tables from cleaned listings."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerline.functions.numbers import null_to_zero
from offerline.operators.joins import null_safe_join, lookup_join
from offerline.operators.ordered import with_row_number
from offerline.schemas import DIMENSIONS, FACT, Dimension
from offerline.scratch import materialize


def build_dimension(cleaned_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the distinct key and attribute combinations. A key whose attributes changed has multiple rows."""
    return cleaned_df.select(*dimension.columns).distinct()


def build_fact(cleaned_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of the four dimension keys and the measures."""
    return cleaned_df.select(*FACT.names).distinct()


def join_dimensions(
    fact_df: DataFrame, dimensions: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Left join the fact table to its dimensions. Rows with a null or unmatched key get null attributes."""
    joined_df = fact_df
    for dimension, dimension_df in dimensions.items():
        joined_df = lookup_join(
            joined_df,
            dimension_df.select(*dimension.columns),
            [dimension.key],
            "left",
            origin=fact_df,
        )
    return joined_df


def generic_dimension_columns(dimension: Dimension) -> list[Column]:
    """Map a dimension to a schema common to all four: ``dimension``, ``dim_key`` and ``attr_1`` to ``attr_N``."""
    max_attributes = max(len(dim.attributes) for dim in DIMENSIONS)
    attribute_cols = [F.col(name) for name in dimension.attributes]
    attribute_cols += [F.lit(None)] * (max_attributes - len(attribute_cols))
    return [
        F.lit(dimension.name).alias("dimension"),
        F.col(dimension.key).alias("dim_key"),
        *(
            column.cast("string").alias(f"attr_{index}")
            for index, column in enumerate(attribute_cols, 1)
        ),
    ]


def assign_surrogate_keys(
    cleaned_df: DataFrame, dimension: Dimension, existing_df: DataFrame
) -> DataFrame:
    """Assign a numeric surrogate key to each distinct combination of a dimension's attributes.

    A combination that already has numeric ids in ``existing_df`` keeps the smallest. The others are
    numbered in order of first appearance, starting at the maximum existing id plus one. Matching is
    null-safe. The result has the attribute columns, ``dim_id``, ``is_new`` and ``listing_rows``.
    """
    attributes = dimension.attributes
    numeric_keys_df = existing_df.filter(
        F.col(dimension.key).cast("string").rlike(r"\A[0-9]{1,18}\z")
    )
    existing_id = F.col(dimension.key).try_cast("bigint")
    existing_keys_df = numeric_keys_df.groupBy(*attributes).agg(
        F.min(existing_id).alias("dim_id")
    )
    incoming_df = cleaned_df.groupBy(*attributes).agg(
        F.min("row_seq").alias("first_seq"), F.count("*").alias("listing_rows")
    )

    joined_df = null_safe_join(
        incoming_df, existing_keys_df, attributes, "left"
    ).withColumn("is_new", F.isnull("dim_id"))
    numbered_df = with_row_number(joined_df, [F.desc("is_new"), "first_seq"], "arrival")
    next_id = numeric_keys_df.select(null_to_zero(F.max(existing_id))).scalar() + F.col(
        "arrival"
    )
    return materialize(
        numbered_df.select(
            *attributes,
            F.coalesce("dim_id", next_id).alias("dim_id"),
            "is_new",
            "listing_rows",
        )
    )


def union_key_mappings(key_mappings: Mapping[Dimension, DataFrame]) -> DataFrame:
    """Union :func:`assign_surrogate_keys` results, adding ``dimension`` and renaming attributes to ``attr_N``."""
    dfs = []
    for dimension, mapping_df in key_mappings.items():
        renames = {
            name: f"attr_{index}" for index, name in enumerate(dimension.attributes, 1)
        }
        dfs.append(
            mapping_df.withColumnsRenamed(renames).select(
                F.lit(dimension.name).alias("dimension"), "*"
            )
        )
    return reduce(DataFrame.unionByName, dfs)


def attach_surrogate_keys(
    cleaned_df: DataFrame, dimension: Dimension, mapping_df: DataFrame
) -> DataFrame:
    """Set each row's dimension key to its id in ``mapping_df``, the result of :func:`assign_surrogate_keys`."""
    lookup_df = mapping_df.select(
        *dimension.attributes, F.col("dim_id").cast("string").alias(dimension.key)
    )
    origin_df = cleaned_df.select("row_seq", *dimension.attributes)
    return lookup_join(
        cleaned_df.drop(dimension.key),
        lookup_df,
        dimension.attributes,
        "left",
        origin_df,
    )
