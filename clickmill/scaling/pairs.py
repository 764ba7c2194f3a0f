"""Item co-occurrence counting that scales to very large sets.

The number of pairs is quadratic in the set size, and a scraper's session can contain the whole
catalogue. Such large sets are never expanded into pairs. Instead, each is assigned one bit, each
item gets a bitmap of the large sets that contain it, and a bitwise AND gives the large sets that
two items share. The remaining sets are expanded in tiles of bounded size.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmill.functions.numbers import floor_div
from clickmill.scaling.joins import lookup_join
from clickmill.scaling.scans import with_row_number
from clickmill.session import materialize, snapshot

TILE_ITEMS = 256

_WORD_BITS = 64
_UNROLLED_WORDS = 16

# Counting one expanded pair costs about as much as comparing this many bitmap words.
_WORDS_PER_PAIR = 20


def find_oversized_sets(members: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the sets larger than one tile, with their ``size``. ``members`` must be distinct."""
    sizes = members.groupBy(*group_cols).agg(F.count("*").alias("size"))
    return materialize(sizes.filter(F.col("size") > TILE_ITEMS))


def top_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, ranked in ``place``. Tasks apply the limit before the shuffle."""
    ranked = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.filter(F.col("place") <= n)


def _repartition_without_coalescing(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to a fixed count so that Spark does not coalesce small, compute-heavy partitions."""
    spark = rows.sparkSession
    return rows.repartition(spark.sparkContext.defaultParallelism * 4, *keys)


def cheapest_giant_count(
    members: DataFrame, oversized: DataFrame, group_cols: Sequence[str], item: str
) -> int:
    """Estimate how many of the largest sets are cheaper to compare as bitmaps than to expand.

    Each power of two is tried as the size threshold. The choice affects only performance, not
    the resulting counts.
    """
    tiered = oversized.withColumn("tier", F.floor(F.log2("size")))
    tiers = sorted(
        tiered.groupBy("tier").agg(F.count("*"), F.sum(F.pow("size", 2) / 2)).collect(),
        reverse=True,
    )
    if not tiers:
        return 0
    signatures = (
        F.bit_xor(F.when(F.col("tier") >= tier, F.xxhash64(*group_cols))).alias(
            f"_{tier}"
        )
        for tier, *_ in tiers
    )
    item_signatures = (
        lookup_join(members, tiered, group_cols)
        .groupBy(item)
        .agg(*signatures)
        .drop(item)
    )
    n_large_sets = 0
    pairs_avoided = 0.0
    savings = {0: 0.0}
    class_counts = item_signatures.agg(
        *map(F.approx_count_distinct, item_signatures.columns)
    ).first()
    for (_, n_sets, n_pairs), n_classes in zip(tiers, class_counts):
        n_large_sets = n_large_sets + n_sets
        pairs_avoided = pairs_avoided + n_pairs
        savings[n_large_sets] = (
            pairs_avoided * _WORDS_PER_PAIR
            - n_classes**2 * math.ceil(n_large_sets / _WORD_BITS)
        )
    return max(savings, key=savings.get)


class LargeSetBitmaps:
    """Per-item membership bitmaps for the ``count`` largest oversized sets, as arrays of 64-bit words."""

    def __init__(
        self,
        members: DataFrame,
        oversized: DataFrame,
        group_cols: Sequence[str],
        item: str,
        count: int,
    ):
        self._words = math.ceil(count / _WORD_BITS)
        ranked = with_row_number(oversized, "giant_no", [F.desc("size"), *group_cols])
        tagged_members = lookup_join(
            members,
            ranked.filter(F.col("giant_no") <= count).drop("size"),
            group_cols,
            "left",
        )
        self.other_members = tagged_members.filter(F.col("giant_no").isNull()).drop(
            "giant_no"
        )

        bit_index = (F.col("giant_no") - 1).cast("int")
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index % _WORD_BITS
        )
        sparse_bitmaps = (
            tagged_members.dropna(subset="giant_no")
            .groupBy(
                F.col(item).alias("item"),
                floor_div(bit_index, _WORD_BITS).alias("word"),
            )
            .agg(F.bit_or(bit_mask).alias("bits"))
            .groupBy("item")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias(
                    "bits"
                )
            )
        )
        word_indices = F.sequence(F.lit(0), F.lit(self._words - 1))
        bitmap = F.transform(
            word_indices, lambda i: F.coalesce(F.col("bits")[i], F.lit(0))
        )
        self._flags = snapshot(sparse_bitmaps.select("item", bitmap.alias("flags")))

    def _shared(self, *bitmap_cols: str) -> Column:
        """Count the bits set in all the given bitmap columns; null if any of them is null."""

        def count_common_bits(word_index: Column | int) -> Column:
            intersection = F.col(bitmap_cols[0])[word_index]
            for name in bitmap_cols[1:]:
                intersection = intersection.bitwiseAND(F.col(name)[word_index])
            return F.bit_count(intersection)

        # Spark generates code for an unrolled sum, but interprets higher-order functions.
        if self._words <= _UNROLLED_WORDS:
            return sum(map(count_common_bits, range(self._words)))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(self._words - 1)),
            F.lit(0),
            lambda acc, i: acc + count_common_bits(i),
        )

    def added_to(
        self, counts: DataFrame, item_cols: Sequence[str], count: str
    ) -> DataFrame:
        """Increment ``count`` by the number of large sets containing all items in a row's ``item_cols``."""
        with_bitmaps = counts
        bitmap_cols = [f"_{item}_flags" for item in item_cols]
        for item, bitmap_col in zip(item_cols, bitmap_cols):
            with_bitmaps = lookup_join(
                with_bitmaps, self._flags.toDF(item, bitmap_col), [item], "left"
            )
        total_count = F.col(count) + F.coalesce(self._shared(*bitmap_cols), F.lit(0))
        return with_bitmaps.withColumn(count, total_count).select(*counts.columns)

    def leading_partners(self, n: int) -> DataFrame:
        """Return ``(item, partner)`` rows for each item's top ``n`` partners by shared large sets.

        An item can be its own partner. Items with identical bitmaps form an equivalence class and
        have the same partners. Each class is first compared with the tile of classes that have the
        most bits set, which gives a threshold that any other partner must reach. A partner's overlap
        cannot exceed its own bit count, so tiles below the threshold are pruned.
        """
        classes = (
            top_n_per_key(self._flags, ["flags"], ["item"], n)
            .groupBy("flags")
            .agg(
                F.min("item").alias("class"), F.collect_list("item").alias("delegates")
            )
            .withColumn("weight", self._shared("flags"))
        )
        classes = with_row_number(classes, "rank", [F.desc("weight"), "class"])
        classes = snapshot(
            classes.withColumn("tile", floor_div(F.col("rank") - 1, TILE_ITEMS))
        )
        query_classes = classes.select("class", "flags")
        default_threshold = {"bar": F.lit(1), "bar_item": F.lit(2**63 - 1)}
        top_partners = snapshot(
            self._contest(
                query_classes.withColumns({**default_threshold, "tile": F.lit(0)}),
                classes,
                1,
                n,
            )
        )

        if (n_tiles := math.ceil(classes.count() / TILE_ITEMS)) > 1:
            thresholds = (
                top_partners.filter(F.col("place") == n)
                .select("class", "shared", "partner")
                .toDF("class", *default_threshold)
            )
            last_tiles = (
                classes.filter("tile > 0")
                .groupBy("weight")
                .agg(F.max("tile").alias("tile"))
                .select(F.explode(F.sequence(F.lit(1), "weight")).alias("bar"), "tile")
                .groupBy("bar")
                .agg(F.max("tile").alias("last_tile"))
            )
            with_thresholds = query_classes.join(thresholds, "class", "left")
            with_thresholds = with_thresholds.withColumns(
                {
                    name: F.coalesce(name, value)
                    for name, value in default_threshold.items()
                }
            )
            with_thresholds = lookup_join(with_thresholds, last_tiles, ["bar"])
            tile = F.explode(F.sequence(F.lit(1), "last_tile"))
            additional_partners = self._contest(
                with_thresholds.withColumn("tile", tile), classes, n_tiles, n
            )
            top_partners = top_n_per_key(
                top_partners.unionByName(additional_partners),
                ["class"],
                [F.desc("shared"), "partner"],
                n,
            )
        partners_by_bitmap = (
            top_partners.join(query_classes, "class")
            .groupBy("flags")
            .agg(F.collect_list("partner").alias("partners"))
        )
        return lookup_join(self._flags, partners_by_bitmap, ["flags"]).select(
            "item", F.explode("partners").alias("partner")
        )

    def _contest(
        self, query_classes: DataFrame, classes: DataFrame, n_tiles: int, n: int
    ) -> DataFrame:
        """Return each query class's top ``n`` partners in its ``tile`` that meet its threshold."""
        n_salts = math.ceil(
            classes.sparkSession.sparkContext.defaultParallelism * 16 / n_tiles
        )
        salt = F.pmod(F.xxhash64("class"), F.lit(n_salts)).cast("int")
        query_classes = query_classes.withColumns(
            {"lane": salt, "tile": F.col("tile").cast("long")}
        )
        candidates = classes.filter(F.col("tile") < n_tiles).select(
            "tile",
            F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1))).alias("lane"),
            F.col("class").alias("rival"),
            F.col("flags").alias("rival_flags"),
            "delegates",
        )
        scored_partners = (
            _repartition_without_coalescing(query_classes, "tile", "lane")
            .join(
                _repartition_without_coalescing(candidates, "tile", "lane").hint(
                    "shuffle_hash"
                ),
                ["tile", "lane"],
            )
            .withColumn("shared", self._shared("flags", "rival_flags"))
            .filter(
                F.col("shared")
                >= F.col("bar") + (F.col("rival") > F.col("bar_item")).cast("int")
            )
            .select("class", "shared", F.explode("delegates").alias("partner"))
        )
        return top_n_per_key(
            scored_partners, ["class"], [F.desc("shared"), "partner"], n
        )


def generate_tiled_pairs(
    members: DataFrame, oversized: DataFrame, group_cols: Sequence[str], item: str
) -> DataFrame:
    """Generate each set's item pairs as ``low < high``, along with ``group_cols``.

    An oversized set is hashed into tiles of about ``TILE_ITEMS`` items, and its tile pairs are
    distributed across the cluster. Aggregate the result so that pairs are combined before any shuffle.
    """
    tile_counts = oversized.select(
        *group_cols, F.ceil(F.col("size") / TILE_ITEMS).alias("tiles")
    )
    tiles = (
        lookup_join(members, tile_counts, group_cols, "left")
        .fillna(1, ["tiles"])
        .groupBy(*group_cols, "tiles", F.pmod(F.xxhash64(item), "tiles").alias("tile"))
        .agg(F.collect_list(item).alias("items"))
    )

    def explode_pairs(tile_pairs: DataFrame) -> DataFrame:
        exploded = tile_pairs.withColumn("one", F.explode("items"))
        return exploded.select(
            *group_cols, "one", F.explode("other_items").alias("other")
        )

    pairs = explode_pairs(tiles.withColumn("other_items", F.col("items"))).filter(
        "one < other"
    )
    if not oversized.isEmpty():
        other_tiles = tiles.filter(F.col("tile") > 0).select(
            *group_cols,
            F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile"),
            F.col("tile").alias("other_tile"),
            F.col("items").alias("other_items"),
        )
        tile_pairs = tiles.filter(F.col("tiles") > 1).join(
            other_tiles, [*group_cols, "tile"]
        )
        pairs = pairs.unionByName(
            explode_pairs(
                _repartition_without_coalescing(
                    tile_pairs, *group_cols, "tile", "other_tile"
                )
            )
        )
    return pairs.select(
        *group_cols,
        F.least("one", "other").alias("low"),
        F.greatest("one", "other").alias("high"),
    )
