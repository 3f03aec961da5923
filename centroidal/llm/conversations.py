"""Minimum-cost repair of conversations with blank, duplicate or truncated turns, or invalid role sequences.

The optimal edits form a Viterbi path (`edit_paths`), computed in parallel by rank convergence (Maleki et al., 2014).
Each conversation is split into chunks of bounded size, and every chunk computes its backward costs from a speculative
vector, as if it were the last chunk. Fix-up passes then give each chunk the costs at the start of its successor
and recompute it until the old and new vectors differ only by a constant, which usually takes a few rows. Once all
boundary costs have converged, every chunk can trace its edits. The entry state of each chunk is speculated and
fixed up in the same way, in the forward direction.

The passes read one symbol per turn, never the text. Single-chunk conversations skip them and are shuffled once.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from centroidal.llm import edit_paths
from centroidal.llm.edit_paths import (
    AFTER_ASSISTANT,
    FORCED_DELETE_SYMBOL,
    END_COSTS,
    START,
)
from centroidal.operators.relational import (
    broadcast_if_small,
    lookup_join,
    with_row_numbers,
)
from centroidal.sources.paths import Scratch, materialize

CHUNK_ROWS = 128

# A fix-up pass propagates a change through this many adjacent chunks in one task. This limits the number of passes
# even when costs never converge, as in a long run of turns with the same role.
MAX_SEQUENTIAL_CHUNKS = 4096

FAULT_TYPES = ("blank", "duplicate", "truncated")

_CHUNK_KEY_COLUMNS = ["conv_id", "chunk"]
_TURN_COLUMNS = ["turn", "role", "text"]
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_EDIT_PATH_SCHEMA = "cost bigint, audit string, turns array<struct<edit: string, row: int, role: string>>"

# Computes a chunk's outgoing value from its row and its incoming value. The row's `passed` is null on the first pass.
_PropagateFn = Callable[[dict, tuple], tuple]


def _build_single_chunk_conversations(turns: DataFrame) -> DataFrame:
    """Build one chunk per short conversation. Its boundary values are known, so no speculation is needed."""
    conversations = turns.groupBy("conv_id").agg(
        sort_array(collect_list(struct(*_TURN_COLUMNS))).alias("rows")
    )
    messages = col("said")
    rows = transform(
        "rows",
        lambda row, i: row.withField(
            "is_repeat", array_position(messages, messages[i]) <= i
        ),
    )
    return conversations.withColumn(
        "said", arrays_zip("rows.role", "rows.text")
    ).select(
        "conv_id",
        lit(0).cast("long").alias("chunk"),
        lit(True).alias("is_last"),
        _flag_faults(rows).alias("rows"),
        lit(None).cast("struct<turn: bigint, initial: string>").alias("previous"),
        lit(list(END_COSTS)).alias("after"),
        lit(START).alias("state"),
    )


def _flag_faults(rows: Column) -> Column:
    """Annotate each row with the `initial` of its role and the first matching `fault`, if any."""

    def annotate_row(row: Column) -> Column:
        conditions = (
            ~row.text.rlike(r"\S"),
            row.is_repeat,
            ~row.text.rlike(r"[.!?]\s*+\z"),
        )
        fault = coalesce(
            *(when(condition, name) for name, condition in zip(FAULT_TYPES, conditions))
        )
        turn_fields = (row[name].alias(name) for name in _TURN_COLUMNS)
        return struct(
            *turn_fields,
            substring(row.role, 1, 1).alias("initial"),
            fault.alias("fault"),
        )

    return transform(rows, annotate_row)


def _encode_row_symbols() -> Column:
    def to_symbol(row: Column) -> Column:
        letter = when(row.initial.isin("s", "u", "a"), row.initial).otherwise("o")
        return (
            when(row.fault.isNull(), letter)
            .when(row.fault == "truncated", upper(letter))
            .otherwise(FORCED_DELETE_SYMBOL)
        )

    return array_join(transform("rows", to_symbol), "")


def _split_into_chunks(
    turns: DataFrame, chunk_rows: int, scratch: Scratch
) -> DataFrame:
    """Group turns into chunks of `rows`.

    Row numbers are computed per range slice, and duplicates are detected from the first position of each message.
    """
    # Add a unique tiebreaker so that even a large number of identical rows spreads across many slices.
    turns_with_id = scratch.write(
        turns.withColumn("copy", monotonically_increasing_id())
    )
    numbered = with_row_numbers(
        turns_with_id, ["conv_id"], [*_TURN_COLUMNS, "copy"], "place"
    )
    numbered = numbered.withColumn("said", unhex(sha2("text", 256)))
    dedup_keys = ["conv_id", "role", "said"]
    first_occurrences = numbered.groupBy(*dedup_keys).agg(F.min("place").alias("first"))
    row = struct(
        "place", *_TURN_COLUMNS, (col("place") > col("first")).alias("is_repeat")
    )
    return (
        lookup_join(numbered, first_occurrences, dedup_keys)
        .groupBy("conv_id", expr(f"(place - 1) div {chunk_rows}").alias("chunk"))
        .agg(_flag_faults(sort_array(collect_list(row))).alias("rows"))
    )


def _with_neighbour_value(chunks: DataFrame, offset: int, value: Column) -> DataFrame:
    """Add `value` from the chunk `offset` positions earlier, or null if there is no such chunk."""
    return lookup_join(
        chunks,
        chunks.select("conv_id", (col("chunk") + offset).alias("chunk"), value),
        _CHUNK_KEY_COLUMNS,
    )


def _propagate_boundary_values(
    chunks: DataFrame,
    initial_guess: Column,
    propagate: _PropagateFn,
    step: int,
    max_sequential_chunks: int,
    scratch: Scratch,
) -> DataFrame:
    """Propagate values in the direction of `step` until convergence, storing each chunk's incoming value in `assumed`."""

    def speculate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                row | {"passed": propagate(row, tuple(row["assumed"]))}
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, batch.schema)

    def fix_up(group: pa.Table) -> pa.Table:
        rows = group.sort_by("chunk").to_pylist()[::step]
        incoming = rows[0]["arriving"] or rows[0]["assumed"]
        for row in rows:
            if incoming != row["assumed"]:
                row.update(
                    passed=list(propagate(row, tuple(incoming))), assumed=incoming
                )
            incoming = row["passed"]
        return pa.Table.from_pylist(
            rows, group.drop_columns(["arriving", "relay"]).schema
        )

    initial_chunks = chunks.withColumns(
        {"assumed": initial_guess, "passed": lit(None).cast("array<int>")}
    )
    chunks = scratch.write(initial_chunks.mapInArrow(speculate, initial_chunks.schema))
    while True:
        with_incoming = _with_neighbour_value(
            chunks, step, col("passed").alias("arriving")
        )
        if with_incoming.where(col("arriving") != col("assumed")).isEmpty():
            return chunks.drop("passed")
        groups = with_incoming.withColumn(
            "relay", expr(f"chunk div {max_sequential_chunks}")
        ).groupBy("conv_id", "relay")
        previous_chunks = chunks
        chunks = scratch.write(groups.applyInArrow(fix_up, chunks.schema))
        scratch.release(previous_chunks)


def _compute_costs_before(chunk: dict, after: tuple) -> tuple:
    if chunk["passed"] is None:
        return edit_paths.normalise_costs(
            edit_paths.backward_costs(chunk["symbols"], after)[0]
        )
    return (
        edit_paths.recompute_costs(chunk["symbols"], tuple(chunk["assumed"]), after)
        or chunk["passed"]
    )


def _compute_state_after(chunk: dict, entered: tuple) -> tuple:
    return (
        edit_paths.trace(
            chunk["symbols"], tuple(chunk["after"]), entered[0], chunk["is_last"]
        ).state,
    )


def _build_multi_chunk_conversations(
    turns: DataFrame, chunk_rows: int, max_sequential_chunks: int
) -> DataFrame:
    """Split long conversations into chunks, each with the backward costs `after` it and its entry `state`."""
    with Scratch() as scratch:
        chunks = materialize(_split_into_chunks(turns, chunk_rows, scratch))
        last_row = element_at("rows", -1)
        last_row = struct(
            last_row.turn.alias("turn"), last_row.initial.alias("initial")
        )
        summaries = scratch.write(
            chunks.select(
                *_CHUNK_KEY_COLUMNS,
                _encode_row_symbols().alias("symbols"),
                last_row.alias("last"),
            )
        )
        summaries = _with_neighbour_value(
            summaries, 1, col("last").alias("previous")
        ).drop("last")
        summaries = _with_neighbour_value(
            summaries, -1, lit(False).alias("is_last")
        ).fillna({"is_last": True})
        summaries = _propagate_boundary_values(
            summaries,
            lit(list(END_COSTS)),
            _compute_costs_before,
            -1,
            max_sequential_chunks,
            scratch,
        )
        entry_state = array(when(col("chunk") == 0, START).otherwise(AFTER_ASSISTANT))
        summaries = _propagate_boundary_values(
            summaries.withColumnRenamed("assumed", "after"),
            entry_state,
            _compute_state_after,
            1,
            max_sequential_chunks,
            scratch,
        )
        boundaries = materialize(
            summaries.withColumn("state", col("assumed")[0]).drop("symbols", "assumed")
        )
    return lookup_join(chunks, broadcast_if_small(boundaries, 160), _CHUNK_KEY_COLUMNS)


def _trace_and_apply_edits(chunks: DataFrame) -> DataFrame:
    """Trace each chunk's edits, apply them, and count its faults."""
    path_type = StructType.fromDDL(_EDIT_PATH_SCHEMA)
    arrow_type = to_arrow_type(path_type)

    @arrow_udf(path_type)
    def trace_udf(
        symbols: pa.Array, after: pa.Array, states: pa.Array, is_last: pa.Array
    ) -> pa.Array:
        inputs = zip(
            symbols.tolist(),
            map(tuple, after.tolist()),
            states.tolist(),
            is_last.tolist(),
        )
        unique_inputs = {}
        indices = [
            unique_inputs.setdefault(args, len(unique_inputs)) for args in inputs
        ]
        return pa.array(
            [edit_paths.trace(*args)[:3] for args in unique_inputs], arrow_type
        ).take(indices)

    def apply_edit(step: Column) -> Column:
        source = get("rows", step.row)
        role = coalesce(step.role, source.role)
        text = coalesce(source.text, lit(""))
        return struct(
            source.turn.alias("turn"),
            role.alias("role"),
            text.alias("text"),
            step.edit.alias("edit"),
        )

    def count_where(predicate: Callable) -> Column:
        return size(F.filter("rows", predicate)).cast("long")

    def count_fault(name: str) -> Column:
        return count_where(lambda row: row.fault == name).alias(name)

    def get_previous(index: Column, name: str) -> Column:
        return when(index > 0, get("rows", index - 1)[name]).otherwise(
            col("previous")[name]
        )

    return chunks.withColumn(
        "path", trace_udf(_encode_row_symbols(), "after", "state", "is_last")
    ).select(
        *_CHUNK_KEY_COLUMNS,
        "is_last",
        array_min("rows.turn").alias("min_turn"),
        array_max("rows.turn").alias("max_turn"),
        count_where(lambda row, i: ~row.turn.eqNullSafe(get_previous(i, "turn"))).alias(
            "new_turns"
        ),
        *map(count_fault, FAULT_TYPES),
        count_where(
            lambda row, i: ~concat(get_previous(i, "initial"), row.initial).isin(
                *_VALID_ROLE_TRANSITIONS
            )
        ).alias("illegal"),
        "path.cost",
        "path.audit",
        transform("path.turns", apply_edit).alias("turns"),
    )


def repair_conversations(
    turns: DataFrame,
    chunk_rows: int = CHUNK_ROWS,
    max_sequential_chunks: int = MAX_SEQUENTIAL_CHUNKS,
) -> DataFrame:
    """Repair rows of `conv_id`, `turn`, `role` and `text`; pass the result to `repaired_turns` or `repair_report`.

    Each conversation is ordered by turn, nulls first, with ties broken by role and text. A row gets the first
    matching fault: `blank` if it is only whitespace, `duplicate` if its role and text appeared earlier, `truncated`
    if it does not end in `.`, `!` or `?`. Keeping a row costs 0, relabelling it as user or assistant 1, deleting
    it 2, and inserting an empty turn 5. Blank and duplicate rows must be deleted, and keeping a truncated row
    adds 5. The repair is the minimum-cost edit sequence that makes the role initials match `(s?(ua)+)?`. Ties go
    to the sequence whose `audit` string of edit codes (K, R, D, I) sorts first.

    Returns one row per chunk, with its repaired `turns`. A task holds `chunk_rows` texts at a time; neither
    that nor `max_sequential_chunks` affects the repair. A null role or text is treated as a single space, null ids
    form one conversation, repeated rows count as duplicates, other columns are ignored, and empty input returns no rows.
    """
    sanitized_cols = (
        make_valid_utf8(coalesce(col(name).cast("string"), lit(" "))).alias(name)
        for name in _TURN_COLUMNS[1:]
    )
    turns = turns.select("conv_id", col("turn").cast("long"), *sanitized_cols)
    long_conv_ids = materialize(
        turns.groupBy("conv_id").count().where(col("count") > chunk_rows).drop("count")
    )
    n_long = long_conv_ids.count()
    if not n_long:
        return _trace_and_apply_edits(_build_single_chunk_conversations(turns))
    long_conv_ids = broadcast_if_small(long_conv_ids, 64, n_long)
    single_chunk = _build_single_chunk_conversations(
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_anti")
    )
    multi_chunk = _build_multi_chunk_conversations(
        lookup_join(turns, long_conv_ids, ["conv_id"], "left_semi"),
        chunk_rows,
        max_sequential_chunks,
    )
    return _trace_and_apply_edits(single_chunk).unionByName(
        _trace_and_apply_edits(multi_chunk)
    )


def repaired_turns(chunks: DataFrame) -> DataFrame:
    """Explode chunks into repaired turns: `role`, `text`, `edit` and original `turn`, with sort keys `chunk`, `place`."""
    return chunks.select(
        *_CHUNK_KEY_COLUMNS, posexplode("turns").alias("place", "row")
    ).select(*_CHUNK_KEY_COLUMNS, "place", "row.*")


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each conversation's audit string and SHA-256 digest, streaming its pre-sorted chunks one at a time."""
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(batch["conv_id"], batch["audit"], batch["transcript"])
    )
    for _, conv_chunks in groupby(chunks, lambda chunk: chunk[0].as_py()):
        digest = hashlib.sha256()
        audits = []
        separator = b""
        for conv_id, audit, transcript in conv_chunks:
            audits.append(audit.as_py())
            if lines := transcript.as_py().encode():
                digest.update(separator + lines)
                separator = b"\n"
        yield pa.record_batch(
            {
                "conv_id": pa.repeat(conv_id, 1),
                "audit": ["".join(audits)],
                "repaired_sha256": [digest.hexdigest()],
            }
        )


def repair_report(chunks: DataFrame) -> DataFrame:
    """Return one row per conversation with its fault counts, repair `cost` and `audit`, and a digest of the result.

    `gaps` counts the turn numbers missing between the minimum and the maximum, and is null if the count
    overflows a long. `illegal` counts adjacent turns whose role initials are not `su`, `ua` or `au`.
    `repaired_sha256` is the hash of the `role:text` lines. It cannot be computed in parallel, so the chunks of a
    long conversation are streamed through a single task.
    """
    lines = transform("turns", lambda turn: concat(turn.role, lit(":"), turn.text))
    chunks = chunks.withColumn("transcript", array_join(lines, "\n")).drop("turns")
    is_single_chunk = (col("chunk") == 0) & col("is_last")
    single_chunk = chunks.where(is_single_chunk).withColumn(
        "repaired_sha256", sha2("transcript", 256)
    )
    multi_chunk = chunks.where(~is_single_chunk)
    sorted_chunks = (
        multi_chunk.select(*_CHUNK_KEY_COLUMNS, "audit", "transcript")
        .repartition("conv_id")
        .sortWithinPartitions(*_CHUNK_KEY_COLUMNS)
    )
    digests = sorted_chunks.mapInArrow(
        _digest_conversations,
        single_chunk.select("conv_id", "audit", "repaired_sha256").schema,
    )
    all_chunks = single_chunk.unionByName(
        multi_chunk.drop("audit"), allowMissingColumns=True
    )
    gaps = (
        F.max("max_turn").cast("decimal(20)")
        - F.min("min_turn")
        + 1
        - F.sum("new_turns")
    )
    return (
        all_chunks.unionByName(digests, allowMissingColumns=True)
        .groupBy("conv_id")
        .agg(
            zeroifnull(gaps).try_cast("long").alias("gaps"),
            *(F.sum(name).alias(name) for name in (*FAULT_TYPES, "illegal", "cost")),
            *(F.max(name).alias(name) for name in ("audit", "repaired_sha256")),
        )
    )
