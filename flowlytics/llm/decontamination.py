"""Detect benchmark passages in training documents, allowing for word substitutions.

A *spaced seed* is the hash of the words that a fixed mask selects at a position. Documents and
benchmark items are joined on their seeds, and the words around each hit, its *context*, are then
compared. The masks are validated to be lossless: wherever the substitutions fall in a window, some
seed avoids them all. See Kucherov, Noé and Roytberg, "Multiseed lossless filtration" (2005).

Contexts are deduplicated on both sides before the join, so a frequently copied passage is compared
once, and repetitive text such as a table of zeros costs no more than prose.

Words are lowercased runs of letters, marks and digits, so punctuation and line breaks are ignored.
In scripts without spaces, each character is a word. Only built-in Spark functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlytics.llm.frames import LookupTable, select_columns_like, unique_column_name

# Unicode blocks for Thai and Lao, Burmese, Khmer, kana, Chinese characters, and half-width kana.
_UNSPACED_SCRIPT_RANGES = (
    r"\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{30FF}"
    r"\x{3400}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}\x{FF66}-\x{FF9F}"
)
_WORD_PATTERN = rf"[a-z0-9[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPT_RANGES}]]]+|[\p{{L}}\p{{M}}\p{{N}}]"


def _mask_positions(mask: str) -> list[int]:
    """Return the word positions that a mask includes in the hash."""
    return [position for position, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks used to find candidate matches.

    A document overlaps an item if they share ``window`` consecutive words, or all the words of a
    shorter item. The number of mismatches allowed depends on the length: ``substitutions`` in a
    full window, one if it is at least the mask span, and none below that. By default that is two in
    13 words, one in 8 to 12 and none in up to 7. Every item with at least one word is searched.
    """

    masks: tuple[str, ...] = ("11110011", "11010111")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        masks = (*self.masks, *self.masks_for(self.span))
        if any(len(mask) != self.span or "1" not in mask for mask in masks):
            raise ValueError("Masks must be equally long and each keep a word.")
        shifts = range(self.reach + 1)
        placements = [
            {shift + pos for pos in _mask_positions(mask)}
            for mask in self.masks
            for shift in shifts
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"The masks miss a window with substitutions at {mismatches}."
                )

    @property
    def span(self) -> int:
        """Number of words that a mask covers."""
        return len(self.masks[0])

    @property
    def reach(self) -> int:
        """Maximum number of words that a window can extend on either side of its seed."""
        return self.window - self.span

    def substitutions_in(self, width: int) -> int:
        """Return the number of substitutions allowed when comparing ``width`` words."""
        if width >= self.window:
            return self.substitutions
        return min(self.substitutions, 1) if width >= self.span else 0

    def masks_for(self, width: int) -> tuple[str, ...]:
        """Return masks for ``width`` words. For one substitution, each skips 1/4 of the span."""
        if width < self.span:
            return ("1" * width,)
        if width >= self.window or not self.substitutions:
            return self.masks
        gap = max(self.span // 4, 1)
        return tuple(
            "".join(
                "0" if start <= pos < start + gap else "1" for pos in range(self.span)
            )
            for start in range(0, self.span, gap)
        )


DEFAULT_SEEDS = SpacedSeeds()


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return one row per span of a document ``(doc_id, text)`` overlapping an ``(item_id, text)``.

    Each window is trimmed to its first and last matching word. Adjacent or overlapping windows for
    the same item are merged into one span, given as zero-based word offsets ``[start, end)`` in the
    document. ``item_start`` is the first word of the item that aligns with ``start``. Duplicate
    rows are reported once.
    """
    return _OverlapSearch(docs, benchmark, seeds).overlaps().drop("row_key")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Add ``contaminated``, and the ``overlap_words`` and ``item_id`` of the longest overlap.

    Every row is kept and evaluated on its own text, even if its id is null or duplicated. Null and
    empty texts are clean, as is everything if the benchmark is empty. Ties for the longest overlap
    are broken by the smallest item id. Existing columns with these names are replaced.
    """
    key_col = unique_column_name(docs, "row_key")
    longest_col = unique_column_name(docs, "longest")
    negated_length = (F.col("start") - F.col("end")).alias("shortfall")
    longest_overlaps = (
        _OverlapSearch(docs, benchmark, seeds)
        .overlaps()
        .groupBy(F.col("row_key").alias(key_col))
        .agg(F.min(F.struct(negated_length, "item_id")).alias(longest_col))
    )
    output_columns = {
        "contaminated": F.col(longest_col).isNotNull(),
        "overlap_words": F.coalesce(-F.col(longest_col)["shortfall"], F.lit(0)),
        "item_id": F.col(longest_col)["item_id"],
    }
    joined = LookupTable(longest_overlaps).join_to(
        docs.withColumn(key_col, _row_key()), [key_col], "left"
    )
    return joined.withColumns(output_columns).drop(key_col, longest_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = DEFAULT_SEEDS
) -> DataFrame:
    """Return the rows that ``flag_contaminated`` considers clean, with their columns unchanged."""
    key_col = unique_column_name(docs, "row_key")
    contaminated_keys = (
        _OverlapSearch(docs, benchmark, seeds).leaking_rows().toDF(key_col)
    )
    clean_docs = LookupTable(contaminated_keys).join_to(
        docs.withColumn(key_col, _row_key()), [key_col], "anti"
    )
    return select_columns_like(clean_docs, docs)


class _OverlapSearch:
    """Shared search state: benchmark seeds, document seed hits, and verified context pairs."""

    def __init__(self, docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds):
        self.items, masks = _build_item_seeds(benchmark, seeds)
        seed_lookup = LookupTable(self.items.select("seed").distinct())
        texts = docs.select(_row_key().alias("row_key"), "doc_id", "text")
        if not seed_lookup.fits_broadcast:
            # Prefilter on seeds alone, so contexts are shuffled only for documents with a hit.
            doc_seeds = _explode_seeds(texts, seeds, masks).select("seed", "row_key")
            candidate_keys = (
                seed_lookup.join_to(doc_seeds, ["seed"], "semi")
                .select("row_key")
                .distinct()
            )
            texts = LookupTable(candidate_keys).join_to(texts, ["row_key"], "semi")
        hits = seed_lookup.join_to(
            _explode_seeds(texts, seeds, masks), ["seed"], "semi"
        )
        self.hits = _with_context_key(LookupTable(hits).rows, seeds)

        doc_contexts = self.hits.select("seed", "key", "context").distinct()
        item_contexts = self.items.selectExpr(
            "seed", "item_key", "context AS item_context", "width"
        )
        self.matches = LookupTable(
            _verify_candidate_pairs(
                LookupTable(item_contexts.distinct()).join_to(doc_contexts, ["seed"]),
                seeds,
            )
        )

    def leaking_rows(self) -> DataFrame:
        """Return the distinct ``row_key`` values of the documents with any overlap."""
        return (
            self.matches.join_to(self.hits, ["key"], "semi")
            .select("row_key")
            .distinct()
        )

    def overlaps(self) -> DataFrame:
        """Return merged overlap spans as ``(row_key, doc_id, item_id, start, end, item_start)``."""
        item_positions = self.items.groupBy("item_key", "item_id").agg(
            F.min("position").alias("at")
        )
        item_matches = (
            self.matches.join_to(item_positions, ["item_key"])
            .groupBy("key", "item_id", "start")
            .agg(
                F.max("end").alias("end"),
                F.min(F.col("at") + F.col("start")).alias("item_start"),
            )
        )
        pair_keys = ["row_key", "doc_id", "item_id"]
        max_end = F.max("end").alias("end")
        # Window partitions are bounded: each has at most one row per word of a single document.
        pair_window = Window.partitionBy(*pair_keys).orderBy("start")
        prev_max_end = F.max("end").over(
            pair_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            LookupTable(item_matches)
            .join_to(self.hits, ["key"])
            .withColumns(
                {bound: F.col("position") + F.col(bound) for bound in ("start", "end")}
            )
            .groupBy(*pair_keys, "start")
            .agg(max_end, F.min("item_start").alias("item_start"))
            .withColumn("follows_gap", F.col("start") > prev_max_end)
            .withColumn("stretch", F.count_if("follows_gap").over(pair_window))
            .groupBy(*pair_keys, "stretch")
            .agg(
                F.min("start").alias("start"), max_end, F.min_by("item_start", "start")
            )
            .drop("stretch")
            .toDF(*pair_keys, "start", "end", "item_start")
        )


def _extract_words() -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _build_item_seeds(
    benchmark: DataFrame, seeds: SpacedSeeds
) -> tuple[DataFrame, tuple[str, ...]]:
    """Return the benchmark items' seeds, with the ``width`` to compare, and the required masks.

    Each mask costs one seed per word of the corpus, so only masks for widths that occur are used.
    """
    width = F.least(F.size(_extract_words()), F.lit(seeds.window)).alias("width")
    items = benchmark.select("item_id", "text", width).where("width > 0")
    widths = sorted(row["width"] for row in items.select("width").distinct().collect())
    seeds_by_masks = {
        masks: _explode_seeds(
            items.where(F.col("width").isin(*group_widths)), seeds, masks
        )
        for masks, group_widths in groupby(widths or [seeds.window], seeds.masks_for)
    }
    item_seeds = LookupTable(
        reduce(lambda acc, df: acc.union(df), seeds_by_masks.values())
    ).rows
    all_masks = tuple(dict.fromkeys(mask for masks in seeds_by_masks for mask in masks))
    return (
        _with_context_key(item_seeds, seeds).withColumnRenamed("key", "item_key"),
        all_masks,
    )


def _explode_seeds(
    texts: DataFrame, seeds: SpacedSeeds, masks: tuple[str, ...]
) -> DataFrame:
    """Return one row per position and mask, with its ``seed`` and ``context`` of word hashes.

    The context is null-padded past the ends of the text. Spark builds it only for rows that use it.
    """
    padding = F.array_repeat(F.lit(None).cast("long"), seeds.reach)
    hashes = F.concat(
        padding, F.transform(_extract_words(), lambda word: F.xxhash64(word)), padding
    )
    max_position = F.size("hashes") - 2 * seeds.reach - min(map(len, masks))
    seed_start = F.col("position") + seeds.reach
    seed_hashes = [
        F.xxhash64(
            F.lit(mask),
            *(F.get("hashes", seed_start + pos) for pos in _mask_positions(mask)),
        )
        for mask in masks
    ]
    return (
        texts.withColumn("hashes", hashes)
        .withColumn(
            "position",
            F.explode(F.when(max_position >= 0, F.sequence(F.lit(0), max_position))),
        )
        .withColumn("seed", F.explode(F.array(*seed_hashes)))
        .withColumn(
            "context",
            F.slice("hashes", F.col("position") + 1, seeds.window + seeds.reach),
        )
        .drop("text", "hashes")
    )


def _with_context_key(df: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Add a ``key`` hashed from the seed and its context.

    ``xxhash64`` skips nulls, so the number of preceding words is included to account for padding.
    """
    words_before = F.least("position", F.lit(seeds.reach))
    return df.withColumn("key", F.xxhash64("seed", words_before, "context"))


def _verify_candidate_pairs(pairs: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Return each ``(key, item_key)`` with a matching window, and its span relative to the seed.

    All windows of a pair contain the seed, so they form one contiguous span. A window that extends
    past the end of either text contains a null and is excluded.
    """
    slices = (
        F.slice(name, F.col("shift") + 1, "width")
        for name in ("context", "item_context")
    )
    max_mismatches = F.get(
        F.lit([seeds.substitutions_in(n) for n in range(seeds.window + 1)]), "width"
    )
    mismatches = F.aggregate(
        "agrees", F.lit(0), lambda acc, equal: acc + (~equal).cast("int")
    )
    window_start = F.col("shift") - seeds.reach
    start = window_start + F.array_position("agrees", True) - 1
    end = (
        window_start + F.col("width") + 1 - F.array_position(F.reverse("agrees"), True)
    )
    return (
        pairs.withColumn("shift", F.explode(F.sequence(F.lit(0), F.lit(seeds.reach))))
        .withColumn("agrees", F.zip_with(*slices, lambda left, right: left == right))
        .where(mismatches <= max_mismatches)
        .groupBy("key", "item_key")
        .agg(F.min(start).alias("start"), F.max(end).alias("end"))
    )
