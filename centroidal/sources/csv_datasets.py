"""Point CSV datasets, stored one per directory, with a catalog of their locations.

A large dataset is written by multiple tasks. Each part file includes the header, and sorting the
files by name preserves row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    from_csv,
    inline,
    isnan,
    lit,
    replace,
    substring_index,
    when,
)

from centroidal.functions.text import to_folder_name
from centroidal.session import core_count, temporary_settings
from centroidal.sources.paths import materialize
from centroidal.sources.splits import with_line_numbers, scan_lines, split_totals
from centroidal.sources.store import Table


class CsvDatasets:
    """A directory of CSV datasets. Rewriting a dataset replaces only that dataset's files."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Table(spark, f"{path}/files")
        self._catalog = Table(spark, f"{path}/catalog")

    def catalog(self) -> DataFrame:
        """Return one row per dataset with its identifiers, current `path`, `n_files` and `bytes` on disk."""
        return self._catalog.read()

    def write(
        self, df: DataFrame, datasets: DataFrame, **options: str | bool
    ) -> DataFrame:
        """Write rows as CSV, upsert the catalog entries, and return every `line` read back from the files.

        `df` and `datasets` share the column `dataset`, a sanitized directory name; `df` must be sorted within and
        across partitions. Each returned line includes its dataset's columns and a `row_no` (0 for the header).
        """
        with self._files.commit(df.schema, replace=False) as output_dir:
            df.write.options(maxRecordsPerFile=0, **options).partitionBy("dataset").csv(
                output_dir
            )
        # By default Spark would launch one listing task per directory and, with this many small files,
        # skew the scan by packing all the large files into a few tasks.
        n_cores = core_count(self.spark)
        small_files_conf = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(n_cores),
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.files.minPartitionNum": str(2 * n_cores),
        }
        with temporary_settings(self.spark, small_files_conf):
            lines = scan_lines(self.spark, [output_dir])
        splits = split_totals(lines).withColumn(
            "dataset", substring_index("path", "/dataset=", -1)
        )
        splits = materialize(splits.drop("path").join(datasets, "dataset"))
        entries = (
            splits.filter(col("split.file_block_start") == 0)
            .groupBy(*datasets.columns)
            .agg(count("*").alias("n_files"), F.sum("split.file_size").alias("bytes"))
            .withColumn("path", concat(lit(f"{output_dir}/dataset="), "dataset"))
        )
        unchanged_entries = self._catalog.read(entries.schema).join(
            entries.select("dataset"), "dataset", "left_anti"
        )
        self._catalog.replace(unchanged_entries.unionByName(entries))
        numbered = with_line_numbers(lines, splits.drop("n_lines")).filter(
            ~col("opens_part") | (col("line_no") == 1)
        )
        return numbered.select(
            *datasets.columns, (col("line_no") - col("part")).alias("row_no"), "line"
        )


def export_points(
    target: CsvDatasets, points: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Write each group's float features and label in `point_id` order, and return the rows read back.

    Null and NaN are written as empty fields, and infinities as `inf` and `-inf`.
    """
    header_names = [f"x{i}" for i in range(1, len(feature_cols) + 1)]
    fields = [
        when(
            ~isnan(column),
            replace(col(column).cast("string"), lit("Infinity"), lit("inf")),
        ).alias(name)
        for column, name in zip(feature_cols, header_names)
    ]
    csv_rows = (
        points.repartitionByRange(group_col, "point_id")
        .withColumn("dataset", to_folder_name(col(group_col)))
        .sortWithinPartitions("dataset", "point_id")
        .select("dataset", *fields, "label")
    )
    datasets = (
        points.select(group_col)
        .distinct()
        .withColumn("dataset", to_folder_name(col(group_col)))
    )
    lines = target.write(csv_rows, datasets, header=True).filter(col("row_no") > 0)
    schema = ", ".join([*(f"{name} float" for name in header_names), "label int"])
    point = from_csv(
        "line",
        schema,
        {"positiveInf": "inf", "negativeInf": "-inf", "mode": "FAILFAST"},
    )
    return lines.select(group_col, "row_no", inline(array(point)))
