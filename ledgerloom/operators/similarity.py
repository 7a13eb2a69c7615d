"""An exact similarity join on Levenshtein distance that avoids all-pairs comparison in large groups.

It uses the pigeonhole filter of Pass-Join (Li, Deng, Wang and Feng, VLDB 2011): if a string is split
into k + 1 segments, k edits leave at least one intact. Strings are blocked so that every matching
pair shares a block. A block with few strings on one side is compared directly. An oversized block is
split by shared segment; that segment is removed, and the filter is reapplied to the remainder. Names
that all end in 'Pvt Ltd' are thus separated by their other segments, and no matching pair is missed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    col,
    concat,
    count_if,
    explode,
    floor,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from ledgerloom.operators.joins import lookup_join, union_all
from ledgerloom.sources.storage import stage

SMALL_BLOCK_SIZE = 32


def edit_distance_join(
    left: DataFrame,
    right: DataFrame | None,
    max_distance: int,
    small_block: int = SMALL_BLOCK_SIZE,
) -> DataFrame:
    """Return all pairs of different strings in the same group that are at most ``max_distance`` edits apart.

    Both sides must have distinct rows of ``group`` and ``text``. If ``right`` is None, ``left`` is
    self-joined and each unordered pair appears once. The result has ``group``, ``left_text``,
    ``right_text`` and ``distance``.
    """
    length_diffs = list(range(0 if right is None else -max_distance, max_distance + 1))
    entries = _block_by_length(left, True, length_diffs).union(
        _block_by_length(left if right is None else right, False, length_diffs)
    )
    final_blocks = []
    while True:
        entries = stage(_flag_oversized_blocks(entries, max_distance, small_block))
        final_blocks.append(entries.where(~col("is_crowded")))
        oversized = entries.where("is_crowded")
        if oversized.isEmpty():
            break
        entries = _split_blocks(_strip_common_affixes(oversized), max_distance)

    blocks = union_all(final_blocks)
    candidates = lookup_join(
        blocks.where("is_left").select(
            "block", "group", "growth", col("text").alias("left_text")
        ),
        blocks.where(~col("is_left")).select(
            "block", "group", col("text").alias("right_text")
        ),
        "block",
        "group",
        how="inner",
    )
    if right is None:
        candidates = candidates.where(
            (col("growth") > 0) | (col("left_text") < col("right_text"))
        )
    distance = levenshtein("left_text", "right_text", max_distance).alias("distance")
    return (
        candidates.select("group", "left_text", "right_text", distance)
        .where(col("distance") > 0)
        .distinct()
    )


def _left_length() -> Column:
    """Return the length of the left-side strings in a row's block. Right-side strings are longer by ``growth``."""
    return length("rest") - when(col("is_left"), 0).otherwise(col("growth"))


def _block_by_length(
    texts: DataFrame, is_left: bool, length_diffs: list[int]
) -> DataFrame:
    """Assign the initial blocks, one per group and pair of lengths. ``rest`` holds the text still to be matched."""
    entries = texts.select(
        "group",
        "text",
        col("text").alias("rest"),
        lit(is_left).alias("is_left"),
        explode(lit(length_diffs)).alias("growth"),
    )
    return entries.withColumn("block", xxhash64("group", "growth", _left_length()))


def _flag_oversized_blocks(
    entries: DataFrame, max_distance: int, small_block: int
) -> DataFrame:
    """Drop blocks with an empty side, and flag those that are large on both sides and can still be split."""
    smaller_side_count = least(count_if("is_left"), count_if(~col("is_left")))
    sizes = (
        entries.groupBy("block")
        .agg(smaller_side_count.alias("size"))
        .where(col("size") > 0)
    )
    is_oversized = (col("size") > small_block) & (_left_length() > max_distance)
    return (
        lookup_join(entries, sizes, "block", how="inner")
        .withColumn("is_crowded", is_oversized)
        .drop("size")
    )


def _shared_prefix_length(text: Column) -> Column:
    """Return an aggregate for a group's common prefix length. Comparing its min and max strings is sufficient."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
    )
    return (array_position(array_append(char_matches, False), False) - 1).cast("int")


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all strings in a block. Edit distances within it are unchanged."""
    affix_lengths = entries.groupBy("block").agg(
        _shared_prefix_length(col("rest")).alias("head"),
        _shared_prefix_length(reverse("rest")).alias("tail"),
        F.min(length("rest")).alias("shortest"),
    )
    strip_length = least(col("head") + col("tail"), "shortest")
    stripped = substr("rest", col("head") + 1, length("rest") - strip_length)
    return lookup_join(entries, affix_lengths, "block").withColumn("rest", stripped)


def _split_blocks(entries: DataFrame, max_distance: int) -> DataFrame:
    """Split each block by segment index, the segment's shift in the right-side strings, and its content.

    Some segment ``i`` is intact with at most ``i`` edits before it and the remaining edits after it,
    so only a few shifts need to be checked.
    """
    num_segments = max_distance + 1
    segment_shifts = [
        struct(lit(segment).alias("segment"), lit(shift).alias("shift"))
        for segment in range(num_segments)
        for shift in range(-segment, segment + 1)
    ]
    segment, shift = col("segment"), col("shift")
    offset = when(col("is_left"), 0).otherwise(shift)
    start, end = col("start"), col("end")
    return (
        entries.select("*", inline(array(*segment_shifts)))
        .where(F.abs(col("growth") - shift) <= max_distance - segment)
        .withColumn(
            "start", floor(segment * _left_length() / num_segments).cast("int") + offset
        )
        .withColumn(
            "end",
            floor((segment + 1) * _left_length() / num_segments).cast("int") + offset,
        )
        .where((start >= 0) & (end <= length("rest")))
        .select(
            "group",
            "text",
            concat(F.left("rest", start), substr("rest", end + 1)).alias("rest"),
            "is_left",
            "growth",
            xxhash64(
                "block", segment, shift, substr("rest", start + 1, end - start)
            ).alias("block"),
        )
    )
