import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from centroidal.llm.batches import Words, slices_by_size


@settings(deadline=None)
@given(st.lists(st.text("aZé. \t\n\v\x00\x1f ", max_size=12), min_size=1, max_size=6))
def test_word_splitting_matches_regex(texts):
    words = Words.of(pa.array(["sliced off", *texts])[1:])
    data, expected, offset = "".join(texts).encode(), [], 0
    for text in texts:
        expected.append(
            [
                (offset + m.start(), m[0].lower())
                for m in re.finditer(rb"[^\x20\x09-\x0D]+", text.encode())
            ]
        )
        offset += len(text.encode())
    indices = np.arange(len(words.starts))
    assert offset == len(data)
    assert list(zip(words.starts, words.phrases(indices, indices + 1))) == sum(
        expected, []
    )
    assert np.diff(words.firsts).tolist() == [len(matches) for matches in expected]


def test_slices_cover_input_and_respect_soft_size_limit():
    sizes = np.array([3, 3, 3, 50, 0, 1, 9, 9])
    slices = slices_by_size(sizes, 8)
    assert (
        np.concatenate([sizes[batch_slice] for batch_slice in slices]).tolist()
        == sizes.tolist()
    )
    assert all(sizes[batch_slice][:-1].sum() < 8 for batch_slice in slices)
