"""Formatting and CSV column expressions match Python reference implementations."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, transform

from centroidal.functions.text import (
    split_csv_line,
    csv_unquoted,
    format_fixed_decimals,
    to_folder_name,
)
from centroidal.session import create_local_dataframe


@pytest.mark.parametrize("places", [2, 4, 6])
def test_format_fixed_decimals_matches_python_rounding(spark, places):
    rng = np.random.default_rng(places)
    ties = (
        np.concatenate([np.arange(2000), rng.integers(0, 10**11, 2000)]) + 0.5
    ) / 10**places
    values = [
        *ties,
        *np.nextafter(ties, 0),
        *np.nextafter(ties, np.inf),
        *(np.arange(-600, 600) / 256),
    ]
    values += [
        *(10 ** rng.uniform(-12, 18, 2000)),
        0.0,
        -0.0,
        -1e-9,
        0.9999999,
        5e-324,
        2.0**62,
        1e22,
    ]
    values += [
        *(10 ** rng.uniform(18, 308, 40)),
        1e23,
        -9.1e18,
        2.0**63,
        np.nextafter(2.0**99, 0),
        -1.79e308,
    ]
    df = create_local_dataframe(
        spark, [(float(value),) for value in values], "value double"
    ).repartition(2)
    for value, text in df.select(
        "value", format_fixed_decimals("value", places)
    ).collect():
        assert text == f"{value:.{places}f}"


def test_format_fixed_decimals_returns_null_for_null_and_non_finite_values(spark):
    df = create_local_dataframe(
        spark, [(None,), (math.nan,), (-math.inf,)], "value double"
    )
    assert [
        text for (text,) in df.select(format_fixed_decimals("value", 2)).collect()
    ] == [None] * 3


def reference_split(line: str) -> list[str]:
    fields = [""]
    in_quotes = False
    after_closing_quote = False
    for character in line:
        if character == '"':
            fields[-1] += '"' * after_closing_quote
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
        after_closing_quote = character == '"' and not in_quotes
    return fields


def test_csv_split_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(8)
        for characters in product('a,"', repeat=length)
    ]
    lines.append('"a""b",' * 20_000 + 'x"y"' * 20_000)
    df = create_local_dataframe(spark, [(line,) for line in lines], "line string")
    for line, fields in df.select(
        "line", transform(split_csv_line(col("line")), csv_unquoted)
    ).collect():
        assert fields == reference_split(line)


def test_folder_names_are_short_safe_and_distinct(spark):
    names = ["a.csv", "A.csv", "a csv", "a/csv", "", "..", "測" * 500, "測" * 501]
    df = create_local_dataframe(spark, [(name,) for name in names], "name string")
    folders = [folder for (folder,) in df.select(to_folder_name(col("name"))).collect()]
    assert len({folder.lower() for folder in folders}) == len(names)
    assert all(
        folder.isascii() and "/" not in folder and len(folder) < 100
        for folder in folders
    )
