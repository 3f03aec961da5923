"""Multi-pattern substring search that avoids a cross join of names and texts."""

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    lit,
    min_by,
    octet_length,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from centroidal.operators.relational import lookup_join
from centroidal.sources.paths import materialize

# Target shard sizes per task. The automaton needs about 50 times as much memory as the names it is built from.
NAME_SHARD_BYTES = 2 << 20
TEXT_SHARD_BYTES = 32 << 20


def _find_first_occurrences(names: list[str], texts: list[str]) -> dict[str, int]:
    """Map each matched name to the index of the first text that contains it (Aho and Corasick, 1975)."""
    first_indices = {"": 0} if "" in names and texts else {}
    automaton = ahocorasick.Automaton()
    for name in filter(None, names):
        automaton.add_word(name, name)
    automaton.make_automaton()
    for index, text in enumerate(texts):
        if len(first_indices) == len(names):
            break
        for _, name in automaton.iter(text):
            first_indices.setdefault(name, index)
    return first_indices


def _n_shards(df: DataFrame, key_col: str, column: str, shard_bytes: int) -> DataFrame:
    return df.groupBy(key_col).agg(
        ceil(F.sum(octet_length(column) + 1) / shard_bytes).alias(f"{column}_shards")
    )


def _shard_and_replicate(
    df: DataFrame,
    shard_counts: DataFrame,
    key_col: str,
    hash_col: str,
    side: str,
    other_side: str,
) -> DataFrame:
    """Hash rows into the shards of `side` and replicate each row across all shards of `other_side`."""
    return lookup_join(df, shard_counts, [key_col], "inner").select(
        *df.columns,
        pmod(xxhash64(hash_col), f"{side}_shards").alias(f"{side}_shard"),
        explode(sequence(lit(0).cast("bigint"), col(f"{other_side}_shards") - 1)).alias(
            f"{other_side}_shard"
        ),
    )


def tile_matches(
    names: DataFrame,
    texts: DataFrame,
    key_col: str,
    order_col: str,
    name_bytes: int,
    text_bytes: int,
) -> DataFrame:
    """Return each name's first match per tile, where a tile pairs a name shard and a text shard of the same key."""

    def search_tile(tile_names: pa.Table, tile_texts: pa.Table) -> pa.Table:
        tile_texts = tile_texts.sort_by(order_col)
        first_indices = _find_first_occurrences(
            tile_names["name"].to_pylist(), tile_texts["text"].to_pylist()
        )
        first_matches = tile_texts.select(output_cols).take(
            pa.array(first_indices.values(), pa.int64())
        )
        return first_matches.append_column("name", pa.array(first_indices, pa.string()))

    output_cols = texts.drop("text").columns
    shard_counts = materialize(
        _n_shards(names, key_col, "name", name_bytes).join(
            _n_shards(texts, key_col, "text", text_bytes), key_col
        )
    )
    name_tiles = _shard_and_replicate(
        names, shard_counts, key_col, "name", "name", "text"
    ).withColumnRenamed(key_col, "_key")
    text_tiles = _shard_and_replicate(
        texts, shard_counts, key_col, order_col, "text", "name"
    )
    tile_cols = "name_shard", "text_shard"
    tiles = name_tiles.groupBy("_key", *tile_cols).cogroup(
        text_tiles.groupBy(key_col, *tile_cols)
    )
    return tiles.applyInArrow(
        search_tile,
        StructType([*texts.drop("text").schema]).add("name", "string").toNullable(),
    )


def find_first_substring_matches(
    names: DataFrame,
    texts: DataFrame,
    key_col: str,
    order_col: str,
    name_bytes: int = NAME_SHARD_BYTES,
    text_bytes: int = TEXT_SHARD_BYTES,
) -> DataFrame:
    """For each distinct key and `name`, return the first row with that key whose `text` contains the name.

    Keys with too many names or texts for one task are split into tiles, so their texts are scanned once per name
    shard. Shard sizes do not affect the result. Unmatched names and the `text` column are omitted from the output.
    """
    value_cols = [column for column in texts.columns if column not in (key_col, "text")]
    matches = tile_matches(names, texts, key_col, order_col, name_bytes, text_bytes)
    first_match = min_by(struct(*value_cols), order_col).alias("first")
    return (
        matches.groupBy(key_col, "name")
        .agg(first_match)
        .select(key_col, "name", "first.*")
    )
