"""Enrich facts with user and province dimension attributes.

IDs are compared as decimal strings, so '07' does not match user 7. Unmatched facts are kept, with
null dimension attributes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillflow.cluster.sizes import fits_broadcast
from tillflow.functions.times import age_on, parse_birth_date
from tillflow.operators.skew import HotKeys, skew_join


def look_up(
    facts: DataFrame,
    join_key: str,
    dimension: DataFrame,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Left join dimension attributes onto `facts`, matching `join_key` to the dimension's `id`.

    A dimension too large to broadcast is first filtered to the fact keys if the facts can be
    broadcast, as in a micro-batch. Hot keys are salted; pass `skewed_like` to detect them in a
    DataFrame with the same skew that is cheaper to scan than the facts.
    """
    fact_key = col(join_key).cast("string").alias("_key")
    attributes = dimension.withColumn("_key", col("id").cast("string")).drop("id")
    if not fits_broadcast(attributes) and fits_broadcast(facts):
        attributes = attributes.join(
            broadcast(facts.select(fact_key)), "_key", "left_semi"
        )
    hot_keys = HotKeys(
        (facts if skewed_like is None else skewed_like).select(fact_key), ["_key"]
    )
    return skew_join(
        facts.select("*", fact_key), attributes, ["_key"], "left", hot_keys
    ).drop("_key")


def enrich_with_user(
    facts: DataFrame,
    users: DataFrame,
    date_col: str,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add `user_gender`, and `user_age` as of the date in `date_col`."""
    attributes = users.select(
        "id",
        col("gender").alias("user_gender"),
        parse_birth_date("birthday").alias("_born"),
    )
    enriched = look_up(facts, "user_id", attributes, skewed_like)
    return enriched.withColumn("user_age", age_on("_born", date_col)).drop("_born")


def enrich_with_province(
    facts: DataFrame, provinces: DataFrame, skewed_like: DataFrame | None = None
) -> DataFrame:
    """Add the province name, ISO code, ISO 3166-2 code and area code."""
    attributes = provinces.selectExpr(
        "id",
        "name AS province_name",
        "iso_code AS province_iso_code",
        "iso_3166_2 AS province_3166_2",
        "area_code AS province_area_code",
    )
    return look_up(facts, "province_id", attributes, skewed_like)
