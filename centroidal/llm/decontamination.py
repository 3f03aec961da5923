"""Detect benchmark contamination in documents with SimHash, using only built-in Spark functions.

Texts are lower-cased and tokenized into words, so that spacing and punctuation do not matter. A
document contains an item if one of its sliding *windows*, with as many word shingles as the item has,

1. has a fingerprint within Hamming distance `radius` of the item's, and
2. reaches `threshold` in weighted Jaccard similarity with it. Shingles are weighted by TF-IDF over the
   benchmark items, so wording that many items share counts for little.

Windows are joined to items with multi-index hashing (Norouzi et al., 2012). A fingerprint is split into blocks;
two fingerprints within the radius differ by at most radius // blocks bits in some block. Each item is indexed under
all block values within that distance of its own, so an equi-join on a window's blocks has no false negatives.

A window starts at every word, for every item size. To keep this affordable, windows that provably cannot
meet condition 2 are pruned before fingerprinting: a shingle that is in no item has the maximum weight,
so a window's similarity never exceeds the fraction of its shingles that occur in the benchmark.
The remaining windows get their bit counts from prefix sums, so the cost per window is independent of its size.
"""

from collections.abc import Callable
from functools import reduce
from itertools import combinations, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    log1p,
    lower,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from centroidal.llm.corpus import pack_rows_with_keys, text_hash_key, sanitized_text
from centroidal.operators.relational import (
    broadcast_if_small,
    computed_once,
    sparse_join,
)
from centroidal.sources.paths import Scratch, materialize

# Long texts are split into segments of this many window starts, which may be processed by different tasks.
STRETCH_SHINGLES = 256

# A match of this many consecutive words of an item is too long to occur by chance.
PASSAGE_WORDS = 10

# Half an item is weaker evidence than the whole. At this similarity, the shortest halves must match exactly.
HALF_THRESHOLD = 0.8

_BLOCK_EDGES = (0, 13, 26, 39, 52, 64)
_STRETCH = ["key", "offset"]


class MatchConfig(NamedTuple):
    """Criteria for matching a window to a benchmark item.

    Changing one word in a 20-word item gives a similarity of 0.71 and flips about 12 fingerprint bits.
    """

    shingle_words: int = 3
    threshold: float = 0.7
    radius: int = 14


class _BenchmarkIndex(NamedTuple):
    items: DataFrame  # item, size, fingerprint, item_weight: one row per distinct text
    shingles: DataFrame  # item, shingle, in_item
    weights: DataFrame  # shingle, weight
    n_items: int
    n_shingles: int
    sizes: list[int]


def _extract_words() -> Column:
    return regexp_extract_all(lower(sanitized_text()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _shingle_count(shingle_words: int) -> Column:
    """Return the number of shingles in `words`. A text shorter than a shingle counts as one shingle."""
    return greatest(F.size("words") - shingle_words + 1, lit(1))


def _hash_shingle_at(place: Column, shingle_words: int) -> Column:
    return xxhash64(*(get("words", place + offset) for offset in range(shingle_words)))


def _hash_shingles(start: Column, stop: Column, shingle_words: int) -> Column:
    return transform(
        sequence(start, stop - 1), lambda place: _hash_shingle_at(place, shingle_words)
    )


def _idf_weight(n_items: int, items_with_shingle: Column) -> Column:
    """Return the IDF weight in integer thousandths, so that sums do not depend on summation order."""
    return F.round(1000 * log1p(n_items / items_with_shingle)).cast("long")


def _lane_bits(max_count: int) -> int:
    """Return the counter (lane) width in bits. Packing lanes into a long lets a few sums count all 64 hash bits."""
    return next(bits for bits in (8, 16, 32) if max_count < 1 << (bits - 1))


def _lane_low_bit_mask(lane_bits: int) -> Column:
    return lit(sum(1 << shift for shift in range(0, 64, lane_bits)))


def _bit_votes(value: Column, bit: int, lane_bits: int) -> Column:
    """Extract the given bit from each lane of a hash, as increments for the packed counters."""
    return shiftright(value, bit).bitwiseAND(_lane_low_bit_mask(lane_bits))


def _majority_bits(
    count_votes: Callable[[int], Column], size: Column, lane_bits: int
) -> Column:
    """Return the bits set in more than half of `size` hashes, given the summed `_bit_votes` of each bit.

    Each counter is biased so that its second-highest bit is set if and only if it has a majority.
    """
    bias = ((1 << (lane_bits - 2)) - 1 - shiftright(size, 1)) * _lane_low_bit_mask(
        lane_bits
    )
    bits = (
        shiftleft(_bit_votes(count_votes(bit) + bias, lane_bits - 2, lane_bits), bit)
        for bit in range(lane_bits)
    )
    return reduce(Column.bitwiseOR, bits)


def fingerprint(hashes: Column, max_size: int) -> Column:
    """Return the SimHash of at most `max_size` hashes: the bits that are set in more than half of them."""
    lane_bits = _lane_bits(max_size)

    def count_votes(bit: int) -> Column:
        return aggregate(
            hashes,
            lit(0).cast("long"),
            lambda acc, value: acc + _bit_votes(value, bit, lane_bits),
        )

    return _majority_bits(count_votes, F.size(hashes), lane_bits)


def _with_block_keys(rows: DataFrame, max_flips: int) -> DataFrame:
    """Explode to one `block_key` per block of `fingerprint` and per combination of up to `max_flips` flipped bits."""
    blocks = []
    for low, high in pairwise(_BLOCK_EDGES):
        bits = [1 << bit for bit in range(high - low)]
        flip_masks = [
            sum(subset)
            for count in range(max_flips + 1)
            for subset in combinations(bits, count)
        ]
        block_value = shiftright("fingerprint", low).bitwiseAND(sum(bits))
        exact_key = shiftleft(col("size").cast("long"), 24) + (low << 16) + block_value
        blocks.append(
            struct(
                exact_key.alias("exact"),
                expr(f"array({','.join(map(str, flip_masks))})").alias("flips"),
            )
        )
    exploded = rows.select("*", inline(array(*blocks))).withColumn(
        "flip", explode("flips")
    )
    return exploded.select(
        *rows.columns, col("exact").bitwiseXOR(col("flip")).alias("block_key")
    )


def _build_benchmark_index(
    benchmark: DataFrame, shingle_words: int, scratch: Scratch
) -> _BenchmarkIndex:
    texts = (
        benchmark.select("text")
        .distinct()
        .select(text_hash_key().alias("item"), _extract_words().alias("words"))
    )
    hashes = _hash_shingles(lit(0), _shingle_count(shingle_words), shingle_words)
    items = scratch.write(
        texts.filter(F.size("words") > 0).select("item", hashes.alias("hashes"))
    )
    # Safe to collect for any benchmark: n distinct sizes require at least n^2 / 2 shingles.
    size_counts = dict(items.groupBy(F.size("hashes")).count().collect())
    n_items = sum(size_counts.values())
    n_shingles = sum(size * count for size, count in size_counts.items())
    sizes = sorted(size_counts) or [1]

    occurrences = items.select("item", explode("hashes").alias("shingle"))
    shingles = scratch.write(
        occurrences.groupBy("item", "shingle").agg(F.count("*").alias("in_item"))
    )
    weights = scratch.write(
        shingles.groupBy("shingle").agg(
            _idf_weight(n_items, F.count("*")).alias("weight")
        )
    )
    weights = broadcast_if_small(weights, 24, n_shingles)
    item_weights = shingles.join(weights, "shingle").groupBy("item")
    item_weights = item_weights.agg(
        F.sum(col("in_item") * col("weight")).alias("item_weight")
    )
    items = items.select(
        "item",
        F.size("hashes").alias("size"),
        fingerprint(col("hashes"), sizes[-1]).alias("fingerprint"),
    ).join(item_weights, "item")
    return _BenchmarkIndex(
        items,
        broadcast_if_small(shingles, 64, n_shingles),
        weights,
        n_items,
        n_shingles,
        sizes,
    )


def _min_known_shingles(window_size: Column, threshold: float) -> Column:
    """Return how many of a window's shingles must occur in the benchmark. The epsilon absorbs rounding error."""
    return greatest(ceil(window_size * threshold - 1e-6), lit(1)).cast("int")


def _has_dense_run(positions: Column, min_count: Column, threshold: float) -> Column:
    """Check whether a run of `min_count` or more sorted positions fills at least `threshold` of the range it spans."""

    def surplus_at(index: Column) -> Column:
        return index - threshold * get(positions, index)

    def update_max_gain(acc: Column, index: Column) -> Column:
        min_surplus = least(acc["least"], surplus_at(index))
        max_gain = greatest(
            acc["gain"], surplus_at(index + min_count - 1) - min_surplus
        )
        return struct(min_surplus.alias("least"), max_gain.alias("gain"))

    initial = lit(None).cast("struct<least: double, gain: double>")
    best = aggregate(
        sequence(lit(0), F.size(positions) - min_count), initial, update_max_gain
    )
    return when(F.size(positions) >= min_count, best["gain"] >= threshold - 1 - 1e-6)


def _find_candidate_segments(
    docs: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig, scratch: Scratch
) -> DataFrame:
    """Return the segments of distinct texts that may contain a match.

    Each row has the segment's `offset`, the last window start relative to it (`last_start`), its shingle
    `hashes`, and the positions of the shingles that occur in the benchmark (`known`).
    """
    shingle_words = config.shingle_words
    overlap = benchmark.sizes[-1] - 1
    stride = max(STRETCH_SHINGLES, overlap)
    position = col("place")
    offset = col("offset")
    n_shingles = col("n_shingles")

    def tokenize(df: DataFrame) -> DataFrame:
        return df.select("key", _extract_words().alias("words")).withColumn(
            "n_shingles", _shingle_count(shingle_words)
        )

    texts = docs.select(text_hash_key().alias("key"), "text")
    min_start = greatest(position - overlap, lit(0))
    shingles = (
        tokenize(texts)
        .withColumn("place", explode(sequence(lit(0), n_shingles - 1)))
        .select(
            "key",
            "n_shingles",
            "place",
            _hash_shingle_at(position, shingle_words).alias("shingle"),
        )
    )
    min_known = _min_known_shingles(
        least(n_shingles, lit(benchmark.sizes[0])), config.threshold
    )
    dense_segments = scratch.write(
        sparse_join(
            shingles,
            benchmark.weights,
            "shingle",
            24 * benchmark.n_shingles,
            "left_semi",
        )
        .withColumn(
            "offset",
            explode(sequence(min_start - min_start % stride, position, lit(stride))),
        )
        .groupBy("key", "n_shingles", "offset")
        .agg(sort_array(collect_set(position - offset)).alias("known"))
        .filter(_has_dense_run(col("known"), min_known, config.threshold))
        .drop("n_shingles")
    )
    candidate_texts = sparse_join(
        texts,
        dense_segments.select("key"),
        "key",
        48 * dense_segments.count(),
        "left_semi",
    )
    return (
        tokenize(candidate_texts.dropDuplicates(["key"]))
        .withColumn("offset", explode(sequence(lit(0), n_shingles - 1, lit(stride))))
        .select(
            "key",
            "offset",
            "n_shingles",
            lit(stride - 1).alias("last_start"),
            F.slice("words", offset + 1, stride + overlap + shingle_words - 1).alias(
                "words"
            ),
        )
        .join(dense_segments.hint("merge"), _STRETCH)
        .withColumn(
            "hashes",
            _hash_shingles(lit(0), _shingle_count(shingle_words), shingle_words),
        )
        .drop("words")
    )


def _with_prefix_votes(segments: DataFrame, lane_bits: int) -> DataFrame:
    """Add `votes`: exclusive prefix sums of the bit votes, `lane_bits` values per position and for the segment end."""
    running_window = (
        Window.partitionBy(*_STRETCH)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = array(
        *(
            F.sum(_bit_votes(col("hash"), bit, lane_bits)).over(running_window)
            for bit in range(lane_bits)
        )
    )
    prefix_sums = (
        segments.select(*_STRETCH, "hashes")
        .repartition(*_STRETCH)
        .select(
            *_STRETCH,
            posexplode(array_prepend("hashes", lit(0).cast("long"))).alias(
                "place", "hash"
            ),
        )
        .withColumn("sums", sums)
        .groupBy(*_STRETCH)
        .agg(
            flatten(sort_array(collect_list(struct("place", "sums")))["sums"]).alias(
                "votes"
            )
        )
    )
    return prefix_sums.join(segments.hint("merge"), _STRETCH)


def _generate_windows(
    segments: DataFrame, sizes: list[int], threshold: float
) -> DataFrame:
    """Fingerprint every item-sized window with enough known shingles. Each is emitted once, at the first of them."""
    known_index = col("nth")
    window_size = least("size", "n_shingles")
    last_required = get(
        "known", known_index + _min_known_shingles(window_size, threshold) - 1
    )
    min_start = greatest(
        lit(0), get("known", known_index - 1) + 1, last_required - window_size + 1
    )
    max_start = least("place", "last_start", F.size("hashes") - window_size)
    lane_bits = _lane_bits(2 * max(STRETCH_SHINGLES, sizes[-1]))
    starts = (
        _with_prefix_votes(segments, lane_bits)
        .select("*", posexplode("known").alias("nth", "place"))
        .withColumn("size", explode(lit(sizes)))
        .filter(last_required.isNotNull() & (min_start <= max_start))
        .withColumn("start", explode(sequence(min_start, max_start)))
    )

    def count_votes(bit: int) -> Column:
        return get("votes", (col("start") + window_size) * lane_bits + bit) - get(
            "votes", col("start") * lane_bits + bit
        )

    windows = computed_once(
        starts, fingerprint=_majority_bits(count_votes, window_size, lane_bits)
    )
    return windows.select(*_STRETCH, "start", "size", "fingerprint")


def _find_candidate_pairs(
    segments: DataFrame, benchmark: _BenchmarkIndex, config: MatchConfig
) -> DataFrame:
    """Return pairs of a `window` and an item of the same size whose fingerprints are within the Hamming radius."""
    windows = _generate_windows(segments, benchmark.sizes, config.threshold)
    radius = config.radius
    max_flips = radius // (len(_BLOCK_EDGES) - 1)
    index = _with_block_keys(benchmark.items, max_flips).withColumnRenamed(
        "fingerprint", "item_fingerprint"
    )
    keys_per_item = sum(
        mask.bit_count() <= max_flips
        for low, high in pairwise(_BLOCK_EDGES)
        for mask in range(1 << (high - low))
    )
    return (
        _with_block_keys(windows, 0)
        .join(
            broadcast_if_small(
                index.drop("size"), 72, benchmark.n_items * keys_per_item
            ),
            "block_key",
        )
        .withColumn(
            "distance",
            bit_count(col("fingerprint").bitwiseXOR(col("item_fingerprint"))),
        )
        .filter(col("distance") <= radius)
        .select(*_STRETCH, "start", "size", "item", "item_weight", "distance")
        .distinct()
        .join(segments.select(*_STRETCH, "hashes").hint("merge"), _STRETCH)
        .withColumn("window", F.slice("hashes", col("start") + 1, col("size")))
        .drop("size", "hashes")
    )


def _verify_candidates(
    candidates: DataFrame, benchmark: _BenchmarkIndex, threshold: float
) -> DataFrame:
    """Return the candidates whose exact weighted Jaccard `similarity` reaches the threshold."""
    pair_columns = [name for name in candidates.columns if name != "window"]
    weight = coalesce("weight", _idf_weight(benchmark.n_items, lit(1)))
    intersection_weight = F.sum(weight * least("count", coalesce("in_item", lit(0))))
    union_weight = (
        F.sum(weight * col("count")) + col("item_weight") - intersection_weight
    )
    return (
        candidates.select(*pair_columns, explode("window").alias("shingle"))
        .groupBy(*pair_columns, "shingle")
        .count()
        .join(benchmark.weights, "shingle", "left")
        .join(benchmark.shingles, ["item", "shingle"], "left")
        .groupBy(*pair_columns)
        .agg((intersection_weight / union_weight).alias("similarity"))
        .filter(col("similarity") >= threshold)
    )


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the most similar window per distinct text (`key`) and matched item, breaking ties by earliest start."""
    with Scratch() as scratch:
        index = _build_benchmark_index(benchmark, config.shingle_words, scratch)
        segments = scratch.write(_find_candidate_segments(docs, index, config, scratch))
        verified = _verify_candidates(
            _find_candidate_pairs(segments, index, config), index, config.threshold
        )
        verified = verified.withColumn("start_word", col("offset") + col("start"))
        item_ids = benchmark.select(text_hash_key().alias("item"), "item_id").distinct()
        match = struct("item_id", "start_word", "distance", "similarity")
        best_match = min_by(
            match, struct(-col("similarity"), "start_word", "distance")
        ).alias("match")
        return materialize(
            verified.join(item_ids, "item")
            .groupBy("key", "item_id")
            .agg(best_match)
            .drop("item_id")
        )


def _split_items_into_halves(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's first and second `half` as text, keeping halves whose shingles are mostly unique to it."""
    words_hash = xxhash64("words").alias("wording")
    half_length = greatest(shiftright(F.size("words"), 1), lit(PASSAGE_WORDS))

    def explode_shingles(rows: DataFrame) -> DataFrame:
        hashes = _hash_shingles(lit(0), _shingle_count(shingle_words), shingle_words)
        distinct_texts = rows.select("words").distinct().select(words_hash, "words")
        return distinct_texts.select("wording", explode(hashes).alias("shingle"))

    items = benchmark.select("item_id", _extract_words().alias("words"))
    slices = array(
        F.slice("words", 1, half_length), F.slice("words", -half_length, half_length)
    )
    halves = items.filter(F.size("words") > half_length).select(
        "item_id", posexplode(slices).alias("nth", "words")
    )
    item_counts = explode_shingles(items).distinct().groupBy("shingle").count()
    is_distinctive = (2 * count_if(col("count") == 1) > F.count("*")).alias("is_own")
    distinctive_keys = (
        explode_shingles(halves)
        .join(item_counts, "shingle")
        .groupBy("wording")
        .agg(is_distinctive)
        .filter("is_own")
    )
    distinctive_halves = halves.select("*", words_hash).join(
        distinctive_keys, "wording", "left_semi"
    )
    return distinctive_halves.select(
        "item_id",
        (col("nth") + 1).alias("half"),
        array_join("words", " ").alias("text"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    with_halves: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, best `similarity` (0 if none) and `matches`.

    `benchmark` has `item_id` and `text` columns. `matches` lists each item found, with the zero-based `start_word`,
    Hamming `distance` and `similarity` of its best window. Ties go to the earliest window.

    A text shorter than an item is compared with it in full. An item with fewer words than a shingle is too short
    to be evidence inside a longer text, and matches only a text of exactly those words; `find_too_short_items` lists
    these. Texts or items that are null or have no words match nothing. Duplicate texts are searched once and share
    the result, and duplicate items are each reported under their own id.

    If `with_halves` is set, both halves of an item are also indexed as items in the same search. This catches edits
    confined to one half, however much they change the full fingerprint, and quotations truncated after the
    midpoint. A half that also reaches `HALF_THRESHOLD` marks its row as contaminated and is listed in `half_matches`
    as `half` 1 or 2. Halves have at least `PASSAGE_WORDS` words, so those of a short item overlap. Halves that are
    mostly boilerplate shared with other items, such as an instruction, are not evidence and are excluded.
    """
    parts = benchmark.select("item_id", lit(0).alias("half"), "text")
    if with_halves:
        parts = materialize(
            parts.unionByName(_split_items_into_halves(benchmark, config.shingle_words))
        )
    matches = _find_best_matches(
        docs, parts.select(struct("item_id", "half").alias("item_id"), "text"), config
    )
    item_id = col("match.item_id.item_id")
    half = col("match.item_id.half")
    matches = matches.filter((half == 0) | (col("match.similarity") >= HALF_THRESHOLD))

    def collect_matches(condition: Column, *id_columns: Column) -> Column:
        match = struct(
            *id_columns, "match.start_word", "match.distance", "match.similarity"
        )
        return sort_array(collect_list(when(condition, match)))

    aggs = collect_matches(half == 0, item_id).alias("matches"), collect_matches(
        half > 0, item_id, half
    ).alias("half_matches")
    matches_by_text = materialize(matches.groupBy("key").agg(*aggs))
    doc_keys = docs.select("doc_id", text_hash_key().alias("key"))
    return doc_keys.join(
        broadcast_if_small(matches_by_text, 128, matches.count()), "key", "left"
    ).select(
        "doc_id",
        col("matches").isNotNull().alias("contaminated"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        coalesce("matches", array()).alias("matches"),
        coalesce("half_matches", array()).alias("half_matches"),
    )


def find_too_short_items(
    benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the benchmark rows with fewer words than a shingle, which are not searched for inside texts."""
    return benchmark.filter(F.size(_extract_words()) < config.shingle_words)


def _extract_passages(benchmark: DataFrame, n_words: int) -> DataFrame:
    """Return every n-gram of `n_words` words in each item as a separate item."""
    items = benchmark.select("item_id", _extract_words().alias("words")).filter(
        F.size("words") >= n_words
    )
    starts = items.withColumn(
        "first", explode(sequence(lit(1), F.size("words") - n_words + 1))
    )
    return starts.select(
        "item_id",
        array_join(F.slice("words", col("first"), n_words), " ").alias("text"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Drop the rows in which `find_contamination` finds an item. An empty benchmark removes nothing.

    If `passage_words` is set, also drop rows that contain that many consecutive words of an item. Use this for texts
    that have had passages removed, where the remainder of an item no longer resembles the whole.
    """
    matched_keys = _find_best_matches(docs, benchmark, config).select("key")
    if passage_words:
        exact_config = MatchConfig(shingle_words=passage_words, threshold=1.0, radius=0)
        matched_keys = matched_keys.union(
            _find_best_matches(
                docs, _extract_passages(benchmark, passage_words), exact_config
            ).select("key")
        )
    return sparse_join(
        pack_rows_with_keys(docs, key=text_hash_key()),
        matched_keys,
        "key",
        48 * matched_keys.count(),
        "left_anti",
    ).select("row.*")
