"""An n-gram language model whose counts are held in a log-frequency Bloom filter.

A text's tokens are its words, with A-Z in lower case, and then an end token. Tokens and n-grams are known
by 64-bit hashes. Single tokens are counted exactly, and give the add-one probability
(c + 1) / (N + V + 1). Every longer n-gram of the training texts goes into the filter, and each order is
smoothed towards the one below it (MacKay and Peto, 1995):

    P(w | context) = (c(context, w) + prior * P(w | shorter context)) / (c(context) + prior)

An estimate from the filter is capped by the counts of the n-gram's two shorter parts, which removes many
false positives and keeps every probability at or below 1.

The filter grows with the corpus and is built in shards of bounded size. A model that fits is broadcast,
and scoring is then one scan. A larger one stays a table: texts are dealt into lots, and each lot sends its
distinct keys to their shards, packed into a row per shard, and gets a byte back for each n-gram. The scores
are equal either way.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from centroidal.llm.batches import (
    Words,
    sizes_to_offsets,
    map_texts,
    mix64,
    get_bytes_and_offsets,
    chunk_batches,
    slices_by_size,
    struct_array,
    chunk_texts,
)
from centroidal.llm.corpus import sanitized_text
from centroidal.llm.frequency_filter import (
    COUNT_OF_LEVEL,
    PAGE_BYTES,
    PAGE_WORDS,
    build_pages,
    page_numbers,
    probe_counts,
    probe_levels,
)
from centroidal.llm.packed_runs import (
    pack_runs,
    pack_sorted_runs,
    unpack_runs,
    unpack_sorted_runs,
)
from centroidal.sources.paths import materialize

ORDER = 2
PRIOR = 500.0
MAX_BROADCAST_BYTES = 192 << 20

# A shard of the filter takes about this many n-gram occurrences.
SHARD_NGRAMS = 1 << 21

# A model is fetched and broadcast in pieces of this many shards, so it is never copied whole.
_PIECE_SHARDS = 8

# A task adds up the counts of this much text before it hands them on.
_COUNTED_BYTES = 16 << 20

# Without a broadcast, texts are scored in lots of about this size.
LOT_BYTES = 4 << 20

# A shard is copied until one copy answers no more keys than this many lots hold in all.
_ANSWERED_LOTS = 8

# Every lot asks for the commonest words, so the number of lots that ask one copy is bounded too.
_ASKING_LOTS = 1 << 20

# Counts are packed and unpacked for this many keys at a time, which keeps the working arrays small.
_PACKED_KEYS = 1 << 17

# No word is empty, so the end token can take the hash of nothing.
_END = xxhash.xxh3_64_intdigest(b"")

_KEY_RUN = "shard bigint, n_keys bigint, first_key bigint, gaps binary"
_SCORES = "n_tokens bigint, n_known bigint, base_score double, score double"


class CorpusTotals(NamedTuple):
    """What the training texts hold."""

    texts: int
    tokens: int
    distinct_tokens: int


class NgramModel(NamedTuple):
    """A trained model. Its tables lie in the shared folder for as long as the application runs."""

    order: int
    totals: CorpusTotals
    vocabulary: DataFrame  # key, count
    n_shards: int
    pages: DataFrame  # shard, n_pages, page, bits


def _lag_within_texts(
    values: np.ndarray, firsts: np.ndarray, at_start: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[firsts[:-1]] = at_start
    return shifted


def _compute_ngram_keys(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """A row per order with the key of the n-gram that ends at each token, and each text's first token."""
    words = Words.of(texts)
    coded = words.coded()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, coded.dictionary.to_numpy(False)), np.uint64
    )
    keys = [np.insert(hashes[coded.indices.to_numpy()], words.firsts[1:], _END)]
    firsts = words.firsts + np.arange(len(words.firsts))
    for n in range(2, order + 1):
        keys.append(
            mix64(mix64(_lag_within_texts(keys[-1], firsts, at_start=n)) + keys[0])
        )
    return np.array(keys), firsts


def _count_keys(
    batches: Iterator[pa.RecordBatch], lowest: int, highest: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Sorted distinct keys and their counts, for the n-grams of these orders in one lot of texts at a time."""
    for lot in chunk_batches(batches, _COUNTED_BYTES // (highest - lowest + 1)):
        keys = [
            _compute_ngram_keys(texts, highest)[0][lowest - 1 :].flatten()
            for texts in chunk_texts(lot["text"])
        ]
        yield np.unique(np.concatenate(keys), return_counts=True)


def _assign_shards(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Shards are ranges of keys, so sorted keys are grouped by shard."""
    return ((keys >> 32) * n_shards >> 32).astype(np.int64)


def _pack_by_shard(
    keys: np.ndarray, n_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """A row per `shard` with its packed run of the sorted keys, and of the columns that go with them."""
    shards, starts = np.unique(_assign_shards(keys, n_shards), return_index=True)
    edges = np.append(starts, len(keys))
    firsts, gaps = pack_sorted_runs(keys, edges)
    runs = {
        "shard": shards,
        "n_keys": np.diff(edges),
        "first_key": firsts.view(np.int64),
        "gaps": gaps,
    }
    return pa.record_batch(
        runs | {name: pack_runs(values, edges) for name, values in columns.items()}
    )


def _unpack_keys(runs: pa.Table) -> np.ndarray:
    """The keys in rows that `_by_shard` made."""
    firsts = runs["first_key"].to_numpy().view(np.uint64)
    return unpack_sorted_runs(
        firsts, runs["gaps"].combine_chunks(), runs["n_keys"].to_numpy()
    )


def _unpack_counts(runs: pa.Table) -> np.ndarray:
    return unpack_runs(runs["counts"].combine_chunks(), runs["n_keys"].to_numpy())


def _to_page_matrix(bits: pa.Array) -> np.ndarray:
    return get_bytes_and_offsets(bits)[0].view(np.uint64).reshape(-1, PAGE_WORDS)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _count_keys(batches, 1, 1):
            yield pa.record_batch({"key": keys.view(np.int64), "count": counts})

    return (
        texts.mapInArrow(count, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def _build_filter(texts: DataFrame, order: int, n_shards: int) -> DataFrame:
    """Shuffle partial counts, packed per shard, add them up exactly, and only then quantise them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, counts in _count_keys(batches, 2, order):
            for start in range(0, len(keys), _PACKED_KEYS):
                part = slice(start, start + _PACKED_KEYS)
                yield _pack_by_shard(keys[part], n_shards, counts=counts[part])

    def build(
        group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0)
        for batch in batches:
            runs = [
                pa.table(batch[rows])
                for rows in slices_by_size(batch["n_keys"].to_numpy(), _PACKED_KEYS)
            ]
            keys, place = np.unique(
                np.concatenate([keys, *map(_unpack_keys, runs)]), return_inverse=True
            )
            counts = np.bincount(
                place, np.concatenate([counts, *map(_unpack_counts, runs)])
            )
        pages = build_pages(keys, counts)
        yield pa.record_batch(
            {
                "shard": np.full(len(pages), group[0].as_py()),
                "n_pages": np.full(len(pages), len(pages)),
                "page": np.arange(len(pages)),
                "bits": [page.tobytes() for page in pages],
            }
        )

    shards = _repartition_and_group(
        texts.mapInArrow(count, f"{_KEY_RUN}, counts binary"), n_shards, "shard"
    )
    return shards.applyInArrow(
        build, "shard bigint, n_pages bigint, page bigint, bits binary"
    )


def train_model(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all n-grams up to `order` in all rows, repeated ones too. A null text is just the end token.

    A model of no rows knows nothing, and gives every text the score 0.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    texts = docs.select(sanitized_text().alias("text"))
    vocabulary = materialize(_count_tokens(texts))
    ends = when(col("key") == int(np.uint64(_END).view(np.int64)), col("count"))
    totals = CorpusTotals(
        *(
            total or 0
            for total in vocabulary.agg(
                F.sum(ends), F.sum("count"), F.count("*")
            ).first()
        )
    )
    n_shards = max(1, math.ceil(totals.tokens * (order - 1) / SHARD_NGRAMS))
    return NgramModel(
        order,
        totals,
        vocabulary,
        n_shards,
        materialize(_build_filter(texts, order, n_shards)),
    )


def _compute_scores(
    counts: np.ndarray, firsts: np.ndarray, totals: CorpusTotals, prior: float
) -> pa.StructArray:
    """Each text's scores, from a row per order with the count of the n-gram that ends at each token."""
    shorter = counts[0]
    base = smoothed = (shorter + 1) / (totals.tokens + totals.distinct_tokens + 1)
    for estimates in counts[1:]:
        context = _lag_within_texts(shorter, firsts, at_start=totals.texts)
        shorter = np.minimum(estimates, np.minimum(context, shorter))
        smoothed = (shorter + prior * smoothed) / (context + prior)
    return struct_array(
        n_tokens=np.diff(firsts),
        n_known=np.add.reduceat(counts[0] > 0, firsts[:-1], dtype=np.int64),
        base_score=np.add.reduceat(np.log10(base), firsts[:-1]),
        score=np.add.reduceat(np.log10(smoothed), firsts[:-1]),
    )


def _shard_of_key(n_shards: int) -> Column:
    """`_shard_numbers` for the column `key`."""
    return shiftright(shiftrightunsigned("key", 32) * n_shards, 32)


class _Piece(NamedTuple):
    """Some consecutive shards of a model, in memory."""

    tokens: (
        np.ndarray
    )  # sorted keys, and a last one with count 0 that gives every search a place to end
    counts: np.ndarray
    first_page: np.ndarray  # of each shard
    pages: np.ndarray

    @classmethod
    def load(cls, model: NgramModel, first: int) -> "_Piece":
        last = first + _PIECE_SHARDS - 1
        known = model.vocabulary.filter(
            _shard_of_key(model.n_shards).between(first, last)
        ).toArrow()
        return cls.of(
            known,
            model.pages.filter(col("shard").between(first, last)).toArrow(),
            first,
        )

    @classmethod
    def of(cls, known: pa.Table, stored: pa.Table, first: int) -> "_Piece":
        """From the rows of the vocabulary and of the pages, for shards from `first` on."""
        tokens = np.append(known["key"].to_numpy(), -1).view(np.uint64)
        order = np.argsort(tokens, kind="stable")
        sizes = np.ones(_PIECE_SHARDS, np.int64)
        sizes[stored["shard"].to_numpy() - first] = stored["n_pages"].to_numpy()
        first_page = sizes_to_offsets(sizes)
        pages = np.zeros((first_page[-1], PAGE_WORDS), np.uint64)
        for rows in stored.to_batches():
            pages[
                first_page[rows["shard"].to_numpy() - first] + rows["page"].to_numpy()
            ] = _to_page_matrix(rows["bits"])
        return cls(
            tokens[order],
            np.append(known["count"].to_numpy(), 0)[order],
            first_page,
            pages,
        )

    def token_counts(self, keys: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.tokens, keys)
        return np.where(self.tokens[place] == keys, self.counts[place], 0)

    def page_of(self, keys: np.ndarray, shard: np.ndarray | int) -> np.ndarray:
        return self.first_page[shard] + page_numbers(
            keys, np.diff(self.first_page)[shard]
        )

    def ngram_counts(self, keys: np.ndarray, shard: np.ndarray) -> np.ndarray:
        return probe_counts(self.pages, self.page_of(keys, shard), keys)


def _score_with_broadcast(model: NgramModel, prior: float) -> Column:
    order = model.order
    totals = model.totals
    n_shards = model.n_shards
    pieces = []
    for first in range(0, n_shards, _PIECE_SHARDS):
        pieces.append(
            model.pages.sparkSession.sparkContext.broadcast(
                tuple(_Piece.load(model, first))
            )
        )
        pa.default_memory_pool().release_unused()

    def look_up(keys: np.ndarray, are_tokens: bool) -> np.ndarray:
        coded = pa.array(keys).dictionary_encode()
        keys = coded.dictionary.to_numpy()
        counts = np.zeros(len(coded.dictionary))
        numbers, shard = np.divmod(_assign_shards(keys, n_shards), _PIECE_SHARDS)
        for number, shared in enumerate(pieces):
            piece = _Piece(*shared.value)
            own = np.flatnonzero(numbers == number)
            counts[own] = (
                piece.token_counts(keys[own])
                if are_tokens
                else piece.ngram_counts(keys[own], shard[own])
            )
        return counts[coded.indices.to_numpy()]

    def score(texts: pa.Array) -> pa.Array:
        keys, firsts = _compute_ngram_keys(texts, order)
        return _compute_scores(
            np.array([look_up(row, n == 0) for n, row in enumerate(keys)]),
            firsts,
            totals,
            prior,
        )

    return map_texts(score, sanitized_text(), _SCORES)


def _assign_batches(docs: DataFrame) -> tuple[DataFrame, int]:
    """The rows with their `lot`, and the number of lots. Copies are dealt out like any other rows."""
    texts = docs.select(
        "doc_id",
        sanitized_text().alias("text"),
        monotonically_increasing_id().alias("row"),
    )
    texts = materialize(texts.withColumn("size", octet_length("text") + 8))
    n_lots = math.ceil((texts.agg(F.sum("size")).first()[0] or 1) / LOT_BYTES)
    return (
        texts.select(pmod(xxhash64("row"), n_lots).alias("lot"), "doc_id", "text"),
        n_lots,
    )


def _repartition_and_group(rows: DataFrame, n_groups: int, *keys: str) -> GroupedData:
    """Groups of like size in as many tasks, whatever the session's number of shuffle partitions."""
    return rows.repartition(n_groups, *keys).groupBy(*keys)


def _batch_ngram_keys(lot: pa.Table, order: int) -> tuple[np.ndarray, np.ndarray]:
    """`_ngram_keys` for all texts of a lot."""
    keys, firsts = zip(
        *(
            _compute_ngram_keys(texts, order)
            for texts in chunk_texts(lot["text"].combine_chunks())
        )
    )
    return np.hstack(keys), sizes_to_offsets(
        np.concatenate([np.diff(part) for part in firsts])
    )


def _build_probes(lots: GroupedData, order: int, n_shards: int) -> DataFrame:
    """Each lot's distinct tokens and longer n-grams by shard, so that even the commonest is sent once a lot."""

    def ask(lot: pa.Table) -> pa.Table:
        parts = []
        for are_tokens, keys in zip(
            (True, False), np.split(_batch_ngram_keys(lot, order)[0], [1])
        ):
            rows = _pack_by_shard(
                np.sort(pa.array(keys.ravel()).unique().to_numpy()), n_shards
            )
            rows = rows.append_column("lot", pa.repeat(lot["lot"][0], len(rows)))
            parts.append(
                rows.append_column("are_tokens", pa.repeat(are_tokens, len(rows)))
            )
        return pa.Table.from_batches(parts)

    return lots.applyInArrow(ask, f"{_KEY_RUN}, lot bigint, are_tokens boolean")


def _lookup_probe_counts(
    probes: DataFrame, model: NgramModel, n_lots: int
) -> DataFrame:
    """The probes with `counts` in place of their keys: exact ones for tokens, and levels for longer n-grams."""

    def answer(asked: pa.Table, stored: pa.Table) -> pa.Table:
        keys = _unpack_keys(asked)
        edges = sizes_to_offsets(asked["n_keys"].to_numpy())
        counts = np.zeros(len(keys), np.int64)
        if len(keys):
            known, pages = (
                stored.filter(stored[name].is_valid()) for name in ("key", "bits")
            )
            piece = _Piece.of(known, pages, asked["shard"][0].as_py())
            is_token = np.repeat(asked["are_tokens"].to_numpy(), np.diff(edges))
            counts[is_token] = piece.token_counts(keys[is_token])
            counts[~is_token] = probe_levels(
                piece.pages, piece.page_of(keys[~is_token], 0), keys[~is_token]
            )
        return asked.select(["lot", "are_tokens", "shard", "n_keys"]).append_column(
            "counts", pack_runs(counts, edges)
        )

    n_copies = math.ceil(n_lots / min(model.n_shards * _ANSWERED_LOTS, _ASKING_LOTS))
    vocabulary = model.vocabulary.withColumn("shard", _shard_of_key(model.n_shards))
    shards = model.pages.unionByName(vocabulary, allowMissingColumns=True)
    shards = shards.withColumn(
        "copy", explode(sequence(lit(0), lit(n_copies - 1)).cast("array<long>"))
    )
    asked, stored = (
        _repartition_and_group(rows, model.n_shards * n_copies, "shard", "copy")
        for rows in (probes.withColumn("copy", col("lot") % n_copies), shards)
    )
    schema = (
        "lot bigint, are_tokens boolean, shard bigint, n_keys bigint, counts binary"
    )
    return asked.cogroup(stored).applyInArrow(answer, schema)


def _score_with_shuffle(docs: DataFrame, model: NgramModel, prior: float) -> DataFrame:
    """Send each lot's keys to the shards of the model, and score its texts with the counts that come back."""
    order, totals = model.order, model.totals

    def score(lot: pa.Table, answers: pa.Table) -> pa.Table:
        (keys, firsts), counts = _batch_ngram_keys(lot, order), []
        for are_tokens, asked in zip((True, False), np.split(keys, [1])):
            # Shard after shard, the answers are in the order of the sorted distinct keys.
            own = answers.filter(
                answers["are_tokens"].to_numpy() == are_tokens
            ).sort_by("shard")
            found = (
                _unpack_counts(own).astype(np.float64)
                if are_tokens
                else COUNT_OF_LEVEL[_unpack_counts(own)]
            )
            counts.append(
                found[np.unique(asked, return_inverse=True)[1]].reshape(asked.shape)
            )
        return lot.select(["doc_id"]).append_column(
            "scores", _compute_scores(np.vstack(counts), firsts, totals, prior)
        )

    texts, n_lots = _assign_batches(docs)
    lots = _repartition_and_group(texts, n_lots, "lot")
    answers = _lookup_probe_counts(
        _build_probes(lots, order, model.n_shards), model, n_lots
    )
    schema = f"{texts.select('doc_id').schema.toDDL()}, scores struct<{_SCORES}>"
    return lots.cogroup(_repartition_and_group(answers, n_lots, "lot")).applyInArrow(
        score, schema
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior: float = PRIOR,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Every row's `doc_id`, `n_tokens`, `n_known` (seen in training), `base_score` and `score`.

    Both scores are log10 probabilities of the whole text: `base_score` by single tokens, and `score` by
    the n-gram model. A null or empty text is just the end token, and repeated rows are each scored.
    """
    if (
        16 * model.totals.distinct_tokens + PAGE_BYTES * model.pages.count()
        <= max_broadcast_bytes
    ):
        scored = docs.select(
            "doc_id", _score_with_broadcast(model, prior).alias("scores")
        )
    else:
        scored = _score_with_shuffle(docs, model, prior)
    return scored.select("doc_id", "scores.*")
