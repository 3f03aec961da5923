"""Column expressions for metrics derived from a single benchmark run."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from centroidal.functions.numbers import finite_or_null, is_finite, is_positive
from centroidal.functions.text import NOT_AVAILABLE, format_thousands

# The baseline version for all speedups, and the result file that holds its timings.
BASELINE_VERSION = "Serial Baseline"
BASELINE_FILE = "Serial_Baseline_Results.csv"

# The versions included in the thread-count sweep, the thread counts, and the versions that run only once.
SWEPT_VERSIONS = ("Naive Parallelism", "Optimized Parallelism")
SWEEP_LEVELS = (1, 2, 4, 8)
UNSWEPT_VERSIONS = (BASELINE_VERSION, "Scikit-Learn K-Means", "PyTorch K-Means")

# Size tier labels keyed by dataset name substring, in order of precedence.
TIERS = {
    "tier1": "Tier 1 (Small)",
    "tier2": "Tier 2 (Medium)",
    "tier3": "Tier 3 (Large)",
}

# Status labels for runs with and without a package power reading.
POWER_CAPTURED = "Captured via powermetrics"
POWER_NOT_CAPTURED = "Available via powermetrics (requires sudo)"


def parse_size_tier(dataset_name: Column) -> Column:
    """Parse the size tier from a dataset name, or return `N/A` if none matches."""
    tier_matches = (
        when(dataset_name.contains(marker), label) for marker, label in TIERS.items()
    )
    return coalesce(*tier_matches, lit(NOT_AVAILABLE))


def shape(n_points: Column, dimensions: Column) -> Column:
    """Format a dataset's shape, such as `12,500 x 8`; null if either input is null."""
    return concat(format_thousands(n_points), lit(" x "), dimensions.cast("string"))


def per_second(amount: Column, seconds: Column) -> Column:
    """Compute a rate such as throughput; 0 if no time elapsed, null if either input is null or not finite."""
    amount = amount.cast("double")
    return when(
        is_finite(amount) & is_finite(seconds),
        when(seconds > 0, amount / seconds).otherwise(0.0),
    )


def cpu_percent(
    user_seconds: Column, system_seconds: Column, wall_seconds: Column
) -> Column:
    """Compute CPU time as a percentage of wall-clock time. Can exceed 100 when multiple cores are used."""
    return per_second(user_seconds + system_seconds, wall_seconds) * 100


def speedup(baseline_seconds: Column, seconds: Column) -> Column:
    """Compute a run's speedup over its baseline; null unless both times are finite and positive."""
    return when(
        is_positive(baseline_seconds) & is_positive(seconds), baseline_seconds / seconds
    )


def energy_joules(watts: Column, seconds: Column) -> Column:
    """Compute energy in joules from mean power and duration; null if either input is null or not finite."""
    return finite_or_null(watts) * finite_or_null(seconds)


def power_status(package_watts: Column) -> Column:
    """Return a status label indicating whether a run's package power was captured."""
    return when(package_watts.isNotNull(), POWER_CAPTURED).otherwise(POWER_NOT_CAPTURED)
