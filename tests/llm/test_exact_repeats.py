import hashlib
import random
import re
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from centroidal.llm import anchors
from centroidal.llm.batches import sizes_to_offsets
from centroidal.llm.exact_repeats import remove_repeats, find_repeat_groups
from centroidal.llm.queries import exact_repeat_removal
from centroidal.llm.suffix_array import SuffixArray
from centroidal.operators import relational
from tests.llm.samples import EDGE_CASE_ROWS, documents_frame, sorted_rows, make_prose

SMALL_TEXTS = st.lists(
    st.lists(st.sampled_from(b"\x00a\xff"), max_size=30).map(bytes),
    min_size=1,
    max_size=4,
)


def concat_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), sizes_to_offsets(
        [len(text) for text in texts]
    )


def sliding_windows(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(len(text) - size + 1)]


def brute_force(rows: list[tuple], size: int) -> list[tuple]:
    """Count every byte window in the corpus and remove those that occur more than once."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        hash(window) for text in texts for window in sliding_windows(text, size)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start, window in enumerate(sliding_windows(text, size)):
            if counts[hash(window)] > 1:
                removal_mask[start : start + size] = b"x" * size
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                len(text),
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return sorted_rows(result)


def collect_removals(result) -> list[tuple]:
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result.collect()
    )


def make_repeated_passages() -> list[tuple]:
    """Generate rows with overlapping, nested and periodic repeats, plus a boilerplate line in every third text."""
    rng = random.Random(3)
    sources = [make_prose(1, 30), make_prose(2, 30), "a" * 200, "xyz" * 70]

    def sample_excerpt() -> str:
        source = rng.choice(sources)
        return source[rng.randrange(len(source)) :][
            : rng.choice([10, 39, 40, 41, 90, 200])
        ]

    boilerplate = "All rights are reserved by whoever made this up for the test."
    parts_per_doc = (
        [sample_excerpt() for _ in range(i % 4)]
        + [boilerplate, make_prose(100 + i, 1)] * (i % 3 == 0)
        for i in range(60)
    )
    return [(i, str(i).join(parts)) for i, parts in enumerate(parts_per_doc)]


@settings(max_examples=400, deadline=None)
@given(SMALL_TEXTS, st.integers(1, 4), st.booleans())
def test_suffix_array_finds_exactly_the_maximal_repeats_and_all_occurrences(
    texts, min_length, duplicate_first
):
    data, offsets = concat_texts(texts)
    copy_counts = np.array([3 if duplicate_first else 1] + [1] * (len(texts) - 1))
    suffix_array = SuffixArray.build(data, offsets, copy_counts, min_length)
    suffixes = [
        data[pos : offsets[offsets > pos][0]].tobytes() for pos in suffix_array.places
    ]
    assert suffixes == sorted(suffixes)

    occurrences = defaultdict(list)
    for text, offset, count in zip(texts, offsets, copy_counts):
        for start in list(range(len(text))) * count:
            for end in range(start + min_length, len(text) + 1):
                left = text[start - 1 : start] or object()
                right = text[end : end + 1] or object()
                occurrences[text[start:end]].append((offset + start, left, right))
    contexts = {
        repeat: [set(values) for values in zip(*entries)]
        for repeat, entries in occurrences.items()
    }
    expected = {
        repeat: positions
        for repeat, (positions, lefts, rights) in contexts.items()
        if len(lefts) > 1 < len(rights)
    }

    repeats = suffix_array.maximal_repeats()
    actual = defaultdict(set)
    for repeat_index, start in zip(*suffix_array.occurrences(repeats)):
        actual[data[start : start + repeats.lengths[repeat_index]].tobytes()].add(start)
    assert actual == expected and len(repeats.lengths) == len(expected)
    covered = {
        start + i
        for repeat, positions in expected.items()
        for start in positions
        for i in range(len(repeat))
    }
    assert [
        pos for span in zip(*suffix_array.covered(repeats)) for pos in range(*span)
    ] == sorted(covered)


@pytest.mark.parametrize("anchor_bytes", [1, 10, 40])
def test_each_window_is_in_one_segment_and_equal_windows_share_an_anchor(
    monkeypatch, anchor_bytes
):
    texts = [text.encode() for _, text in make_repeated_passages()]
    data, offsets = concat_texts(texts)
    segments = anchors.find_anchor_segments(data, offsets, 40, anchor_bytes)
    monkeypatch.setattr(anchors, "_SLICE_WINDOWS", 97)
    assert np.array_equal(
        anchors.find_anchor_segments(data, offsets, 40, anchor_bytes), segments
    )
    keyed_windows = [
        (window, key)
        for _, start, end, key in zip(*segments)
        for window in sliding_windows(data[start:end].tobytes(), 40)
    ]
    assert [window for window, _ in keyed_windows] == [
        window for text in texts for window in sliding_windows(text, 40)
    ]
    assert len(set(keyed_windows)) == len(dict(keyed_windows))


@pytest.mark.parametrize("cramped", [False, True])
def test_removal_matches_brute_force_including_split_anchors_without_broadcast(
    spark, monkeypatch, cramped
):
    if cramped:
        monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 0)
    result = remove_repeats(
        documents_frame(spark, make_repeated_passages()),
        40,
        shard_bytes=100 if cramped else 1 << 20,
    )
    assert collect_removals(result) == brute_force(make_repeated_passages(), 40)


def test_groups_are_globally_maximal_and_list_every_occurrence(spark):
    rows = [
        *make_repeated_passages(),
        (60, make_prose(5, 40)),
        (61, f"So: {make_prose(5, 40)}"),
    ]
    texts = [text.encode() for _, text in rows]
    groups = defaultdict(list)
    window_positions = defaultdict(list)
    for row in find_repeat_groups(documents_frame(spark, rows), 40).collect():
        groups[row.repeat_id, row.n_bytes].append((row.doc_id, row.start))
    for doc_id, text in enumerate(texts):
        for start, window in enumerate(sliding_windows(text, 40)):
            window_positions[window].append((doc_id, start))

    def extend_repeat(positions: list[tuple]) -> tuple:
        left = len(commonprefix([texts[i][:start][::-1] for i, start in positions]))
        right = len(commonprefix([texts[i][start:] for i, start in positions]))
        return left + right, tuple(sorted((i, start - left) for i, start in positions))

    actual = {
        (size, tuple(sorted(positions))) for (_, size), positions in groups.items()
    }
    assert len(actual) == len(groups) and actual >= {
        extend_repeat(positions)
        for positions in window_positions.values()
        if len(positions) > 1
    }
    for size, positions in actual:
        repeat = texts[positions[0][0]][positions[0][1] :][:size]
        all_positions = [
            (i, start)
            for i, start in window_positions[repeat[:40]]
            if texts[i].startswith(repeat, start)
        ]
        assert extend_repeat(all_positions) == (size, positions) and len(positions) > 1


def test_edge_case_rows_and_split_multibyte_character(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, f"{make_prose(20)}é"),
        (21, f"{make_prose(20)}è"),
        (22, "z" * 400),
        (23, "y" * 401),
    ]
    result = remove_repeats(documents_frame(spark, rows))
    assert collect_removals(result) == brute_force(rows, 400)
    assert result.filter("doc_id = 20").first().text == "�"
    assert remove_repeats(documents_frame(spark, [])).count() == 0


def test_removes_repeats_from_multi_megabyte_text(spark):
    text = random.Random(1).randbytes(4 << 20).hex()
    result = remove_repeats(
        documents_frame(spark, [(1, text), (2, f"<{text[3_000_000:3_200_000]}>")])
    )
    assert sorted_rows(result.select("removed.start", "removed.end")) == [
        ([1], [200_001]),
        ([3_000_000], [3_200_000]),
    ]


def test_sample_matches_brute_force(spark, medium_data, sample_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in brute_force(sample_rows, 400)
    ]
    assert sorted_rows(exact_repeat_removal(spark, medium_data)) == sorted_rows(
        expected
    )
