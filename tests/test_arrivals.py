"""Bitmap deduplication drops the same rows as a set of keys would, using a fraction of the space."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from centroidal.sources.tables import read_table_stream
from centroidal.streaming.arrivals import deduplicate_stream, mark_seen, chunk_by_page
from tests.support import write_table

ROW_SCHEMA = pa.schema(
    {"series": pa.int64(), "number": pa.int64(), "text": pa.string()}
)

# The int64 limits, and values on both sides of page boundaries.
BOUNDARY_VALUES = st.sampled_from(
    [-(2**63), -4097, -4096, -65, -64, -1, 0, 7, 8, 63, 64, 4095, 4096, 2**63 - 1]
)


def make_batch(keys: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [dict(zip(ROW_SCHEMA.names, (*key, str(key)))) for key in keys], ROW_SCHEMA
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(BOUNDARY_VALUES, BOUNDARY_VALUES), min_size=1, max_size=30),
        max_size=4,
    )
)
def test_emits_one_row_per_key_in_first_batch_containing_it(batches):
    pages, seen = {}, set()
    for keys in batches:
        emitted = []
        for chunk in chunk_by_page(make_batch(keys), "series", "number").to_pylist():
            page = chunk["series_page"], chunk["number_page"]
            pages[page], unseen = mark_seen(
                pages.get(page), np.frombuffer(chunk["places"], "<u4")
            )
            emitted += (
                pa.ipc.read_record_batch(pa.py_buffer(chunk["rows"]), ROW_SCHEMA)
                .take(unseen)
                .to_pylist()
            )
        assert sorted(tuple(row.values()) for row in emitted) == [
            (*key, str(key)) for key in sorted({*keys} - seen)
        ]
        seen.update(keys)


def test_chunking_removes_duplicates_and_splits_long_series_across_pages():
    chunks = chunk_by_page(
        make_batch([(1, 5)] * 5000 + [(2, number) for number in range(10_000)]),
        "series",
        "number",
    )
    sizes = [len(offsets) // 4 for offsets in chunks["places"].to_pylist()]
    assert sum(sizes) == 10_001 and max(sizes) <= 512
    assert set(chunks["number_page"].to_pylist()) == {0, 1, 2}


def test_page_bitmap_uses_about_one_bit_per_offset_at_worst_and_compresses_when_full():
    first_half, second_half = np.split(
        np.random.default_rng(0).permutation(1 << 18).astype(np.uint32), 2
    )
    half_full, _ = mark_seen(None, first_half)
    full, unseen = mark_seen(
        half_full, np.concatenate([second_half, first_half, second_half])
    )
    assert np.array_equal(np.sort(unseen), np.arange(len(second_half)))
    assert len(half_full) < 33_000 and len(full) < 100


def test_state_has_one_row_per_page_and_duplicate_batch_updates_none(spark, tmp_path):
    lines = [
        {"run_id": run, "line_no": n, "line": f"{run}:{n}"}
        for run in (1, 2, 900)
        for n in range(3000)
    ]
    for part in range(2):
        write_table(tmp_path, "power_lines", lines, part)
    deduplicated_df = deduplicate_stream(
        read_table_stream(spark, str(tmp_path), "power_lines", files_per_batch=1),
        "run_id",
        "line_no",
    )
    writer = deduplicated_df.writeStream.format("parquet").option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.trigger(availableNow=True).start(str(tmp_path / "kept"))
    query.awaitTermination()
    states = [
        progress.stateOperators[0]
        for progress in query.recentProgress
        if progress.numInputRows
    ]
    assert [(state.numRowsTotal, state.numRowsUpdated) for state in states] == [
        (2, 2),
        (2, 0),
    ]
    output_df = spark.read.parquet(str(tmp_path / "kept")).select(
        "run_id", "line_no", "line"
    )
    assert sorted(output_df.collect()) == [tuple(line.values()) for line in lines]


def test_wide_rows_are_split_into_size_limited_chunks():
    rows = [
        {"series": 1, "number": number, "text": "x" * 200} for number in range(3000)
    ]
    payloads = chunk_by_page(
        pa.RecordBatch.from_pylist(rows, ROW_SCHEMA), "series", "number"
    )["rows"].to_pylist()
    assert max(map(len, payloads)) < 3000
    assert [
        row
        for payload in payloads
        for row in pa.ipc.read_record_batch(
            pa.py_buffer(payload), ROW_SCHEMA
        ).to_pylist()
    ] == rows


def test_chunk_without_readings_does_not_serialize_readings_of_other_rows():
    rows = [
        {"series": 0, "number": number, "readings": [{"kind": "cpu"}]}
        for number in range(3000)
    ]
    rows += [{"series": series, "number": 0, "readings": []} for series in (-500, 500)]
    payloads = chunk_by_page(pa.RecordBatch.from_pylist(rows), "series", "number")[
        "rows"
    ].to_pylist()
    assert len(payloads[0]) < 1000 and len(payloads[-1]) < 1000
