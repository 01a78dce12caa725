"""Exact Jaccard self-join on word shingles using vertical partitioning (after Rong et al., 2017).

Shingles are globally ordered by hash, and the hash space is split into ranges called fragments. The
overlap of two sets is the sum of their per-fragment overlaps.

1. Deduplicate identical shingle sets.
2. Count the leading fragment across the corpus and prune sets with too many unique shingles in it
   to reach the threshold. This eliminates most sets using only a fraction of their shingles.
3. Collapse equivalent sets into one representative. Sets of equal size that differ only in shingles
   unique to them, such as pages differing by a timestamp, overlap equally with every other set.
4. Partition the remaining sets into tiles of bounded size, co-locating similar sets. Each tile pair
   compares only the sets whose rarest shingles occur in both tiles (a lossless prefix filter).
5. For each tile pair, compute per-fragment overlaps with matrix products and sum them per set pair.

Pairs stay local to their task unless requested through `similar_pairs`. Grouping needs only a
spanning forest and each set's link count, both of which are bounded by the tile size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    mode,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from tillflow.cluster.scratch import (
    materialize,
    materialize_with_cleanup,
    shuffles_released,
)
from tillflow.cluster.workers import prepare_workers
from tillflow.functions.columns import unique_column_name
from tillflow.llm.text import shingle_set
from tillflow.operators.graph import connected_components, label_local_components
from tillflow.operators.skew import skew_join

# The leading fragment covers a linked set's maximum fraction of unique shingles, plus this margin.
LEADING_MARGIN = 0.12

# Each tile pair uses at least MIN_FRAGMENTS fragments, and more if needed to keep each fragment's
# matrix to about FRAGMENT_CELLS cells.
MIN_FRAGMENTS = 4
FRAGMENT_CELLS = 1 << 21

ColumnOrArray = Column | np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose `width`-word shingle sets have Jaccard similarity >= `threshold`.

    A text with fewer than `width` words is a single shingle. Null texts and texts with no words
    have no shingles and are never linked. Rows are keyed by id and text, so null and duplicate ids
    are safe, and repeated rows count as exact duplicates. Only the id and text columns are read,
    so other column names cannot collide. Empty input returns an empty DataFrame.

    Shingles are compared by 64-bit hash. Each tile is limited to roughly `tile_sets` sets and
    `tile_shingles` shingles, which bounds task size without affecting results.
    """

    width: int = 5
    threshold: float = 0.8
    id_column: str = "doc_id"
    text: str = "text"
    tile_sets: int = 1_000
    tile_shingles: int = 1_000_000

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    def groups(self, documents: DataFrame) -> DataFrame:
        """Return one row per document with its id, `n_shingles` and similarity graph columns.

        `component_id` is the smallest id in its connected component, `n_links` is the number of
        linked documents, and `representative_id` is the smallest id with an identical shingle set.
        """
        return self._grouped(documents).select(
            col("row.id").alias(self.id_column),
            col("size").alias("n_shingles"),
            col("head.id").alias("component_id"),
            "n_links",
            col("first.id").alias("representative_id"),
        )

    def keep_one_per_group(self, documents: DataFrame) -> DataFrame:
        """Deduplicate to the row with the smallest id in each component, preserving its columns."""
        join_key = unique_column_name(documents, "row")
        representatives = (
            self._grouped(documents)
            .where("row = head")
            .select(col("row").alias(join_key))
        )
        representative_docs = documents.withColumn(join_key, self._row()).join(
            representatives, join_key, "left_semi"
        )
        return representative_docs.dropDuplicates([join_key]).drop(join_key)

    def similar_pairs(self, documents: DataFrame) -> DataFrame:
        """Return each linked pair of representatives once: `left_id`, `right_id` and `jaccard`."""
        threshold = self._ratio

        def find_pairs(tile_pair: pa.Table) -> pa.Table:
            (left, right), jaccard = _find_similar_pairs(tile_pair, threshold)
            ids = tile_pair["id"]
            return pa.table(
                {"a": ids.take(left), "b": ids.take(right), "jaccard": jaccard}
            )

        id_type = documents.schema[self.id_column].dataType.simpleString()
        sets = self._whole_sets(documents, self._classes(self._profiles(documents)))
        tile_pairs = self._meetings(sets, self._prefixes(sets))
        pairs = tile_pairs.applyInArrow(
            find_pairs, f"a {id_type}, b {id_type}, jaccard double"
        )
        sorted_ids = sort_array(array("a", "b"))
        return pairs.select(
            sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
        )

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _row(self) -> Column:
        return struct(
            col(self.id_column).alias("id"), xxhash64(self.text).alias("text_hash")
        )

    def _least_overlap(self) -> Column:
        """Return the minimum overlap a set of `size` shingles needs to reach the threshold."""
        numerator, denominator = self._ratio.as_integer_ratio()
        return expr(f"(size * {numerator} + {denominator - 1}) div {denominator}")

    def _grouped(self, documents: DataFrame) -> DataFrame:
        with shuffles_released(documents.sparkSession):
            return materialize_with_cleanup(
                documents.sparkSession, lambda: self._label_rows(documents)
            )

    def _label_rows(self, documents: DataFrame) -> DataFrame:
        profiles = self._profiles(documents)
        distinct_sets = self._classes(profiles)
        linked_sets = self._components(
            self._whole_sets(documents, distinct_sets), distinct_sets
        )
        duplicate_sets = materialize(
            distinct_sets.join(linked_sets, "set", "left")
            .where("size > 0 AND (copies > 1 OR head IS NOT NULL)")
            .select("digest", "first", "copies", "head", "partners")
        )
        labeled_rows = skew_join(
            profiles.select("row", "digest", "size"), duplicate_sets, ["digest"], "left"
        )
        return labeled_rows.selectExpr(
            "row",
            "size",
            "coalesce(head, first, row) AS head",
            "coalesce(first, row) AS first",
            "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
        )

    def _profiles(self, documents: DataFrame) -> DataFrame:
        """Compute each row's shingle set `digest`, `size` and `leading` fragment shingles."""
        prepare_workers(documents.sparkSession)
        width = self.width
        leading_fraction = min(1.0, 1 - self.threshold + LEADING_MARGIN)
        max_leading_hash = int(Fraction(leading_fraction) * (2**64 - 1)) - 2**63

        @pandas_udf("digest binary, size long, leading array<long>")
        def compute_profiles(texts: pd.Series) -> pd.DataFrame:
            sets = (shingle_set(text, width) for text in texts)
            rows = [
                (
                    xxh3_128_digest(hashes),
                    len(hashes),
                    hashes[hashes <= max_leading_hash],
                )
                for hashes in sets
            ]
            return pd.DataFrame(rows, columns=["digest", "size", "leading"])

        profiles = documents.select(
            self._row().alias("row"), compute_profiles(self.text).alias("profile")
        )
        return materialize(profiles.select("row", "profile.*"))

    def _classes(self, profiles: DataFrame) -> DataFrame:
        """Return one row per digest with a `set` id, its `first` row, `copies` and `may_link`."""
        digest_hash = xxhash64("digest").alias("owner")
        unique_shingle_counts = (
            profiles.select(digest_hash, explode("leading").alias("shingle"))
            .groupBy("shingle")
            .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
            .where("owner = last_owner")
            .groupBy("owner")
            .agg(count("*").alias("private"))
        )
        max_overlap = col("size") - coalesce("private", lit(0))
        return materialize(
            profiles.groupBy(digest_hash, "digest", "size")
            .agg(F.min("row").alias("first"), count("*").alias("copies"))
            .join(unique_shingle_counts, "owner", "left")
            .withColumn(
                "may_link", (col("size") > 0) & (max_overlap >= self._least_overlap())
            )
            .withColumn("set", monotonically_increasing_id())
            .drop("owner", "private")
        )

    def _whole_sets(self, documents: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        width = self.width

        @pandas_udf("array<long>")
        def compute_shingles(texts: pd.Series) -> pd.Series:
            return pd.Series([shingle_set(text, width) for text in texts], dtype=object)

        candidates = distinct_sets.where("may_link").selectExpr(
            "first AS row", "set", "size", "copies"
        )
        texts = documents.select(self._row().alias("row"), col(self.text).alias("text"))
        candidate_texts = texts.join(candidates, "row").dropDuplicates(["row"])
        return materialize(
            candidate_texts.select(
                "set",
                "row.id",
                "size",
                "copies",
                compute_shingles("text").alias("shingles"),
            )
        )

    def _prefixes(self, sets: DataFrame) -> DataFrame:
        """Compute each set's `prefix` of rarest shared shingles for prefix filtering.

        The prefixes of linked sets always intersect. Equivalent sets have the same `likeness`.
        `family` is a clustering key: the mode of the smallest set id containing each shared shingle.
        """
        postings = sets.select(
            "set", "size", "copies", explode("shingles").alias("shingle")
        )
        shingle_stats = postings.groupBy("shingle").agg(
            count("*").alias("n"), F.min("set").alias("kin")
        )
        shingles_by_frequency = sort_array(collect_list(struct("n", "shingle")))[
            "shingle"
        ]
        prefix_length = (size("shared") - self._least_overlap() + 1).cast("int")
        equivalence_key = struct(
            "size",
            size("shared").cast("long").alias("overlap"),
            xxhash64("shared").alias("hash"),
            xxhash64("size", "shared").alias("other_hash"),
        )
        return materialize(
            skew_join(postings, shingle_stats.where("n > 1"), ["shingle"])
            .groupBy("set", "size", "copies")
            .agg(
                shingles_by_frequency.alias("shared"),
                mode("kin", deterministic=True).alias("family"),
            )
            .where(prefix_length > 0)
            .withColumns(
                {
                    "prefix": F.slice("shared", 1, prefix_length),
                    "likeness": equivalence_key,
                }
            )
            .drop("shared")
        )

    def _meetings(self, sets: DataFrame, prefixes: DataFrame) -> GroupedData:
        """Assign a `tile` to each set that has a prefix, and group the sets by tile pair.

        A `family` that is too large for one tile is salted across several.
        """
        tiles_needed = greatest(
            count("*") / self.tile_sets, F.sum("size") / self.tile_shingles
        )
        tile_counts = prefixes.groupBy("family").agg(ceil(tiles_needed).alias("tiles"))
        tile_id = xxhash64("family", pmod(xxhash64("set"), coalesce("tiles", lit(1))))
        with_tile_counts = skew_join(
            prefixes, materialize(tile_counts.where("tiles > 1")), ["family"], "left"
        )
        prefix_postings = with_tile_counts.select(
            "set", "copies", tile_id.alias("tile"), explode("prefix").alias("shingle")
        )
        shingle_tiles = prefix_postings.groupBy(
            "shingle", col("tile").alias("host")
        ).count()
        return (
            skew_join(prefix_postings, shingle_tiles, ["shingle"])
            .where("host != tile OR count > 1")
            .withColumns(
                {"low": least("tile", "host"), "high": greatest("tile", "host")}
            )
            .select("set", "copies", "tile", "low", "high")
            .distinct()
            .join(sets.drop("copies"), "set")
            .groupBy("low", "high")
        )

    def _components(self, sets: DataFrame, distinct_sets: DataFrame) -> DataFrame:
        """Find the connected component of each linked `set`.

        `partners` is its number of linked documents and `head` is the component's smallest row key.
        """
        prefixes = self._prefixes(sets)
        representatives = materialize(
            prefixes.groupBy("likeness", "size", "family", "prefix").agg(
                F.min("set").alias("set"), F.sum("copies").alias("copies")
            )
        )
        forest = self._forest(self._meetings(sets, representatives))
        components = connected_components(forest.selectExpr("set AS a", "root AS b"))
        equivalence_classes = (
            representatives.selectExpr("set", "likeness", "copies AS twins")
            .join(
                forest.groupBy("set").agg(F.sum("partners").alias("beyond")),
                "set",
                "left",
            )
            .join(components.withColumnRenamed("node", "set"), "set", "left")
            .selectExpr(
                "likeness", "twins", "beyond", "coalesce(component, set) AS component"
            )
        )
        overlap = col("likeness.overlap")
        class_meets_threshold = _meets_threshold(
            overlap, 2 * col("size") - overlap, self._ratio
        )
        intra_class_links = when(
            class_meets_threshold, col("twins") - col("copies")
        ).otherwise(0)
        linked_sets = materialize(
            skew_join(prefixes.drop("prefix"), equivalence_classes, ["likeness"])
            .select(
                "set",
                "component",
                (zeroifnull("beyond") + intra_class_links).alias("partners"),
            )
            .where("partners > 0")
            .join(distinct_sets.select("set", "first"), "set")
        )
        component_labels = linked_sets.groupBy("component").agg(
            F.min("first").alias("head")
        )
        return skew_join(linked_sets, component_labels, ["component"]).select(
            "set", "partners", "head"
        )

    def _forest(self, tile_pairs: GroupedData) -> DataFrame:
        """Return each linked set's spanning forest `root` and `partners` count per tile pair."""
        threshold = self._ratio

        def build_forest(tile_pair: pa.Table) -> pa.Table:
            edges, _ = _find_similar_pairs(tile_pair, threshold)
            set_ids = tile_pair["set"].to_numpy()
            copies = tile_pair["copies"].to_numpy()
            link_counts = np.zeros(len(set_ids), np.int64)
            np.add.at(link_counts, edges.ravel(), copies[edges[::-1].ravel()])
            roots = set_ids[label_local_components(edges, len(set_ids))]
            return pa.table(
                {"set": set_ids, "root": roots, "partners": link_counts}
            ).filter(link_counts > 0)

        return materialize(
            tile_pairs.applyInArrow(build_forest, "set long, root long, partners long")
        )


def _meets_threshold(
    overlap: ColumnOrArray, union: ColumnOrArray, threshold: Fraction
) -> ColumnOrArray:
    return overlap * threshold.denominator >= union * threshold.numerator


def _find_similar_pairs(
    tile_pair: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile pair's links as a 2 x N array of row indices, and their similarities."""
    tiles = tile_pair["tile"].to_numpy()
    sizes = tile_pair["size"].to_numpy()
    low_tile = tile_pair["low"][0].as_py()
    high_tile = tile_pair["high"][0].as_py()
    left = np.flatnonzero(tiles == low_tile)
    right = np.flatnonzero(tiles == high_tile)
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for incidence in _iter_fragment_matrices(tile_pair["shingles"].combine_chunks()):
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    unions = sizes[left, None] + sizes[right] - overlaps
    is_linked = _meets_threshold(overlaps, unions, threshold)
    rows, columns = np.nonzero(
        np.triu(is_linked, 1) if low_tile == high_tile else is_linked
    )
    return (
        np.stack([left[rows], right[columns]]),
        overlaps[rows, columns] / unions[rows, columns],
    )


def _iter_fragment_matrices(sets: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield a set-by-shingle incidence matrix for the shared shingles in each fragment."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    shingles = shingles[order]
    set_indices = sets.value_parent_indices().to_numpy()[order]
    is_repeat = shingles[1:] == shingles[:-1]
    equals_prev = np.append(False, is_repeat)
    equals_next = np.append(is_repeat, False)
    is_shared = equals_prev | equals_next
    is_run_start = equals_next & ~equals_prev
    shingles = shingles[is_shared]
    set_indices = set_indices[is_shared]
    columns = np.cumsum(is_run_start)[is_shared]

    num_fragments = max(
        MIN_FRAGMENTS, 1 + len(sets) * int(is_run_start.sum()) // FRAGMENT_CELLS
    )
    pivots = np.array(
        [i * 2**64 // num_fragments - 2**63 for i in range(1, num_fragments)], np.int64
    )
    split_points = np.searchsorted(shingles, pivots)
    for rows, fragment_columns in zip(
        np.split(set_indices, split_points), np.split(columns, split_points)
    ):
        if len(rows):
            incidence = np.zeros(
                (len(sets), fragment_columns[-1] - fragment_columns[0] + 1), np.float32
            )
            incidence[rows, fragment_columns - fragment_columns[0]] = 1
            yield incidence
