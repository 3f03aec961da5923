import base64
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from centroidal.llm.queries import BYTE_RANKS_FILE
from centroidal.llm.vocabularies import resolve_tokenizer_path


@pytest.fixture(scope="session")
def ranks_path() -> str:
    return resolve_tokenizer_path(BYTE_RANKS_FILE)


@pytest.fixture(scope="session")
def whole_text_encoding(ranks_path) -> tiktoken.Encoding:
    lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def sample_rows(medium_data) -> list[tuple]:
    table = pq.read_table(f"{medium_data}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
