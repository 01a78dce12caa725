"""Item search reports: facet counts, batch phrase matching and relevance ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    asc_nulls_first,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import NumericType

from tillflow.cluster.scratch import materialize
from tillflow.functions import money
from tillflow.functions.columns import all_of, with_pushdown_barrier
from tillflow.functions.text import contains_all_tokens, matches, token_bitmask, tokens
from tillflow.operators.ranking import (
    first_per_key,
    get_latest_per_id,
    get_top_n_per_key,
)
from tillflow.operators.skew import skew_join, tiled_join

BM25_K1 = 1.2
BM25_B = 0.75


def get_top_buckets(
    wide_orders: DataFrame, item_name: str, fields: Sequence[str], top_n: int = 100
) -> DataFrame:
    """Return the top values per date and field by matching line count, with their spend.

    Ties are broken by ascending value, with numeric fields sorted numerically. Nulls are excluded.
    """

    def build_bucket(field: str) -> Column:
        is_numeric = isinstance(wide_orders.schema[field].dataType, NumericType)
        return struct(
            lit(field).alias("field"),
            col(field).cast("string").alias("bucket"),
            (col(field) if is_numeric else lit(None))
            .cast("decimal(38,6)")
            .alias("number"),
        )

    buckets = (
        wide_orders.filter(matches("sku_name", item_name))
        .select(
            "create_date",
            "split_total_amount",
            inline(array(*map(build_bucket, fields))),
        )
        .filter("bucket IS NOT NULL")
        .groupBy("create_date", "field", "bucket", "number")
        .agg(
            count("*").alias("line_count"),
            money.total("split_total_amount").alias("amount"),
        )
    )
    order_by = [desc("line_count"), "number", "bucket"]
    ranked = get_top_n_per_key(buckets, ["create_date", "field"], order_by, top_n)
    return ranked.select(
        "create_date", "field", "rank", "bucket", "line_count", "amount"
    )


def compute_search_phrase_totals(views: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the count and total amount of matching order lines for each search phrase.

    Phrases and SKU names are first converted to token sets. Each phrase is then compared only with
    names that contain its rarest token, since no other name can match. A tiled join spreads tokens
    shared by many names and phrases across tasks.
    """
    searches = views.filter("page_item_type = 'keyword' AND page_item IS NOT NULL")
    phrases = searches.groupBy(expr("page_item AS phrase")).agg(
        count("*").alias("searches")
    )
    phrases = materialize(phrases.withColumn("wanted", _token_set("phrase")))
    sales_by_name = materialize(
        get_latest_per_id(lines)
        .groupBy("sku_name")
        .agg(
            count("*").alias("lines"),
            money.subtotal("split_total_amount").alias("sold"),
        )
        .select(_token_set("sku_name").alias("held"), "lines", "sold")
        .withColumn("held_bits", token_bitmask("held"))
    )
    postings = sales_by_name.withColumn("token", explode("held"))
    doc_freqs = postings.groupBy("token").agg(count("*").alias("names"))

    query_tokens = (
        phrases.select("wanted").distinct().withColumn("token", explode("wanted"))
    )
    query_doc_freqs = skew_join(query_tokens, doc_freqs, ["token"], "left")
    rarest_tokens = first_per_key(
        query_doc_freqs, ["wanted"], [asc_nulls_first("names"), "token"]
    )
    rarest_tokens = materialize(
        rarest_tokens.select(
            "token", "wanted", token_bitmask("wanted").alias("wanted_bits")
        )
    )
    totals = (
        tiled_join(postings, rarest_tokens, ["token"])
        .filter(
            expr("wanted_bits & ~held_bits = 0") & contains_all_tokens("held", "wanted")
        )
        .groupBy("wanted")
        .agg(
            F.sum("lines").alias("total"),
            money.value(money.sum_subtotals("sold")).alias("amount"),
        )
    )
    phrase_totals = skew_join(phrases, totals, ["wanted"], "left")
    return phrase_totals.fillna(0, ["total", "amount"]).drop("wanted")


def _token_set(text_col: str) -> Column:
    return sort_array(array_distinct(tokens(text_col)))


def rank_by_relevance(lines: DataFrame, item_name: str, top_n: int = 20) -> DataFrame:
    """Return the top matching order lines per date by BM25, with that date's lines as the corpus."""
    single_row_df = lines.sparkSession.range(1, numPartitions=1)
    (query_tokens,) = single_row_df.select(
        array_distinct(tokens(lit(item_name)))
    ).first()
    term_freqs = {
        f"times_{index}": size("tokens") - size(array_remove("tokens", token))
        for index, token in enumerate(query_tokens)
    }
    doc_stats = materialize(
        lines.withColumn("tokens", with_pushdown_barrier(tokens("sku_name")))
        .filter("size(tokens) > 0")
        .withColumns(term_freqs)
        .selectExpr(
            "create_date AS dt",
            "id AS detail_id",
            "size(tokens) AS length",
            *term_freqs,
        )
    )
    corpus_stats = doc_stats.groupBy("dt").agg(
        count("*").alias("lines"),
        avg("length").alias("mean_length"),
        *(
            count_if(col(tf_col) > 0).alias(f"lines_with_{tf_col}")
            for tf_col in term_freqs
        ),
    )

    def score_term(tf_col: str) -> Column:
        doc_freq = col(f"lines_with_{tf_col}")
        idf = log(1 + (col("lines") - doc_freq + 0.5) / (doc_freq + 0.5))
        length_norm = 1 - BM25_B + BM25_B * col("length") / col("mean_length")
        return idf * (BM25_K1 + 1) * col(tf_col) / (col(tf_col) + BM25_K1 * length_norm)

    has_all_tokens = (
        all_of(col(tf_col) > 0 for tf_col in term_freqs) if query_tokens else lit(False)
    )
    matched_lines = skew_join(doc_stats.filter(has_all_tokens), corpus_stats, ["dt"])
    scored = matched_lines.withColumn(
        "score", sum(map(score_term, term_freqs), lit(0.0))
    )
    ranked = get_top_n_per_key(
        scored, ["dt"], [F.round("score", 6).desc(), "detail_id"], top_n
    )
    return ranked.select("dt", "rank", "detail_id", "score")
