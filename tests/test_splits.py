"""Raw files load to the same rows regardless of input splits. All file contents are synthetic."""

import csv
import gzip
import io
import random

import pytest
from pyspark.sql.functions import col, concat, expr, lit
from centroidal.operators import relational
from centroidal.plans.staging import load_result_files
from centroidal.session import temporary_settings
from centroidal.sources.csv_datasets import CsvDatasets
from centroidal.sources.point_csv import parse_headers
from centroidal.sources.result_csv import HEADER
from centroidal.sources.store import Table, filter_quarantined
from tests.odd_tables import result_record
from tests.support import write_table


def override_split_size(spark, size: str):
    settings = {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.files.maxPartitionNum": "5",
    }
    return temporary_settings(spark, settings)


def make_edge_case_file(line_ending: str) -> tuple[str, list[tuple]]:
    """Return a result file's text and each record's (number, start line, hardware, status) from `csv.reader`."""
    rng = random.Random(line_ending)
    tokens = ["\n", "\n\n", "\r\n", "\r", '""', ",", "é", "x" * 400, f"\n{HEADER}\n"]
    hardware = (
        '"' + "".join(rng.choices(tokens, k=rng.randrange(6))) + '"' for _ in range(60)
    )
    text = "".join(
        f"{line}{line_ending}"
        for line in [HEADER, *(result_record(hardware=field) for field in hardware)]
    )
    reader = csv.reader(io.StringIO(text, newline="\n"))
    expected = []
    line_no = 1
    for record_no, fields in enumerate(reader):
        expected.append((record_no, line_no, fields[18], fields[19]))
        line_no = reader.line_num + 1
    return text, expected[1:]


@pytest.mark.parametrize("split_size", ["128m", "97"])
def test_multiline_records_load_as_single_rows_across_splits(
    spark, tmp_path, split_size
):
    (host_dir := tmp_path / "host").mkdir()
    (lf_text, lf_records), (crlf_text, crlf_records) = make_edge_case_file(
        "\n"
    ), make_edge_case_file("\r\n")
    (host_dir / "a.csv").write_bytes(lf_text.encode())
    (host_dir / "b.csv").write_bytes(crlf_text.removesuffix("\r\n").encode())
    (host_dir / "c.csv.gz").write_bytes(gzip.compress(lf_text.encode()))
    (host_dir / "empty.csv").touch()
    with override_split_size(spark, split_size):
        loaded = load_result_files(spark, str(tmp_path), [str(host_dir)])
    expected_by_file = {
        "a.csv": lf_records,
        "b.csv": crlf_records,
        "c.csv.gz": lf_records,
    }
    assert sorted(
        loaded.select(
            "file_name", "record_no", "line_no", "hardware_info", "status"
        ).collect()
    ) == [
        (name, *record)
        for name, records in expected_by_file.items()
        for record in records
    ]
    assert loaded.select("host", "n_points", "speedup").distinct().collect() == [
        ("host", 12_500, None)
    ]


def test_malformed_records_are_quarantined_with_raw_text(spark, tmp_path):
    lines = [
        result_record(),
        '"two\nlines",short',
        result_record(),
        'cut,"never closed',
        "last",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    loaded = load_result_files(spark, f"{tmp_path}/out", [f"{tmp_path}/a.csv"])
    assert sorted(row.record_no for row in loaded.collect()) == [1, 3]
    rejected = filter_quarantined(
        Table(spark, tmp_path / "out" / "loaded_results").read()
    )
    assert sorted(
        rejected.select("record_no", "line_no", "line", "reason").collect()
    ) == [
        (2, 2, lines[1], "wrong_field_count"),
        (4, 5, lines[3], "unclosed_quote"),
        (4, 6, lines[4], "unclosed_quote"),
    ]


def test_line_numbering_across_many_datasets_avoids_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_BYTES", 10 * 128)
    dataset_col = concat(lit("set"), expr("id div 3")).alias("dataset")
    df = spark.range(30, numPartitions=1).select(
        dataset_col, col("id").cast("string").alias("line")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        lines = CsvDatasets(spark, str(tmp_path)).write(
            df, df.select("dataset").distinct()
        )
        parse_headers(lines.toDF("file_name", "line_no", "line")).data_lines.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        assert sorted(lines.collect()) == [
            (f"set{row_id // 3}", row_id % 3, str(row_id)) for row_id in range(30)
        ]
