"""Registry of all jobs in the library, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from centroidal.plans import (
    benchmarks,
    fitting,
    per_dataset,
    performance,
    point_files,
    point_tables,
    power,
    results,
    scoring,
)
from centroidal.streaming import online
from centroidal.streaming import points as point_streams
from centroidal.streaming import power as power_streams
from centroidal.streaming import results as result_streams

_MODULES = (
    point_files,
    point_tables,
    fitting,
    per_dataset,
    scoring,
    benchmarks,
    results,
    performance,
    power,
    point_streams,
    online,
    power_streams,
    result_streams,
)

# A job is any public function defined in these modules whose first two parameters are `spark` and `data_dir`.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}
