"""Result files round-trip unchanged, and loads are idempotent and order-independent."""

import csv
import io
import random
from pathlib import Path

import pytest

from centroidal.operators.text_search import find_first_substring_matches, tile_matches
from centroidal.plans import power
from centroidal.session import create_local_dataframe
from centroidal.sources.store import Table
from tests.support import write_table


def read_part_files(directories: list[str]) -> list[str]:
    return [
        path.read_bytes().decode()
        for directory in directories
        for path in Path(directory).glob("version=*/part-*")
    ]


def parse_csv_rows(text: str) -> list[tuple[str, ...]]:
    return list(map(tuple, csv.reader(io.StringIO(text, newline=""))))


def test_substring_search_splits_skewed_host_across_tiles(spark):
    rng = random.Random(1)

    def sample_host_and_text(max_length: int) -> tuple[str, str]:
        return rng.choice(["hub"] * 8 + ["b", "c"]), "".join(
            rng.choices("abé🌱", k=rng.randint(0, max_length))
        )

    names = sorted({sample_host_and_text(5) for _ in range(300)} | {("alone", "a")})
    lines = [(line_no, *sample_host_and_text(12)) for line_no in range(200)]
    input_dfs = (
        create_local_dataframe(spark, names, "host string, name string"),
        create_local_dataframe(
            spark, lines[::-1], "line_no bigint, host string, text string"
        ),
    )
    matches = {
        (host, name): [
            i for i, line_host, text in lines if line_host == host and name in text
        ]
        for host, name in names
    }
    expected = [
        (*key, line_numbers[0]) for key, line_numbers in matches.items() if line_numbers
    ]
    assert (
        sorted(
            find_first_substring_matches(
                *input_dfs, "host", "line_no", name_bytes=200, text_bytes=300
            ).collect()
        )
        == expected
    )
    assert (
        tile_matches(*input_dfs, "host", "line_no", 200, 300)
        .filter("host = 'hub' and name = 'a'")
        .count()
        > 5
    )
