"""Commands that populate a data directory with raw files or the dataset specs for the standard workload."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from centroidal.operators.relational import lookup_join
from centroidal.session import create_local_dataframe
from centroidal.sources import text_lines
from centroidal.sources.blobs import STANDARD_TIERS
from centroidal.sources.result_csv import parse_multiline_records
from centroidal.sources.store import (
    filter_accepted,
    output_table,
    write_with_quarantine,
)
from centroidal.sources.tables import SCHEMAS, add_new_rows, replace_sources

# Maps each table to its raw file reader and the key columns that identify a row's source file.
_RAW_TABLES = {
    "point_lines": (text_lines.read_point_lines, ["file_name"]),
    "result_lines": (text_lines.read_result_lines, ["host", "file_name"]),
    "power_lines": (text_lines.read_power_lines, ["run_id"]),
    "report_files": (text_lines.read_report_files, ["file_path"]),
}


def import_files(
    spark: SparkSession, data_dir: str, table: str, paths: Sequence[str]
) -> DataFrame:
    """Ingest raw files into point_lines, result_lines, power_lines or report_files, and return the table.

    Re-importing a file refreshes its rows, whether it was appended to or rewritten. Logs without a run id
    and files with a duplicate source key (such as run id, or host and file name) are skipped and recorded
    in the `unplaced_files/<table>` table.
    """
    if table not in _RAW_TABLES:
        raise ValueError(
            f"Cannot import into {table!r}; choose one of {', '.join(_RAW_TABLES)}"
        )
    reader, key_cols = _RAW_TABLES[table]
    raw_rows = reader(spark, paths)
    files = raw_rows.select("path", *key_cols).distinct()
    reason = (
        when(col(key_cols[0]).isNull(), "no_run_id")
        .when(col("count") > 1, "ambiguous")
        .alias("reason")
    )
    rejected_files = (
        lookup_join(files, files.groupBy(*key_cols).count(), key_cols)
        .select("path", reason)
        .dropna()
    )
    rejected_files = output_table(spark, data_dir, f"unplaced_files/{table}").replace(
        rejected_files
    )
    return replace_sources(
        raw_rows.join(rejected_files, "path", "left_anti").drop("path"),
        data_dir,
        table,
        key_cols,
    )


def load_result_files(
    spark: SparkSession, data_dir: str, paths: Sequence[str]
) -> DataFrame:
    """Load result CSV files, which may have multiline quoted fields, into the typed table `loaded_results`.

    Files of any size are read in splits. Each record has its `host` (the parent directory), `file_name`, `record_no`,
    starting `line_no` and 20 fields. Records with an unclosed quote or the wrong field count are quarantined
    with their raw text. Each load overwrites the table.
    """
    records = parse_multiline_records(text_lines.read_result_records(spark, paths))
    return filter_accepted(
        write_with_quarantine(output_table(spark, data_dir, "loaded_results"), records)
    ).drop("line")


def order_standard_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the specs for the small, medium and large standard datasets into dataset_specs, and return the table."""
    specs = create_local_dataframe(spark, STANDARD_TIERS, SCHEMAS["dataset_specs"])
    return add_new_rows(specs, data_dir, "dataset_specs", ["spec_id"])
