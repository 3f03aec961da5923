"""Small test tables of edge-case rows. All data, including the malformed text, is synthetic."""

import math
from datetime import datetime, timedelta, timezone
from pathlib import Path

import numpy as np

from tests.support import write_table

START = datetime(2025, 3, 3, tzinfo=timezone.utc)
NAN, INF = math.nan, math.inf


def padded_vector(*leading_values: float | None) -> list:
    return [*leading_values, *[0.0] * (64 - len(leading_values))]


INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    padded_vector(None),
    padded_vector(NAN),
    padded_vector(1, -INF),
    padded_vector(NAN, None),
]


def points() -> list[dict]:
    rng = np.random.default_rng(1)
    # The first two points are identical, and the third is equidistant from two serving centroids.
    vectors = [
        padded_vector(1, 1),
        padded_vector(1, 1),
        padded_vector(5, 0),
        padded_vector(1e6, -3),
        padded_vector(-0.0),
        padded_vector(0.0),
    ]
    vectors += [
        padded_vector(*np.round(centre + rng.normal(size=2), 2))
        for centre in np.tile([[0, 0], [10, 0], [0, 10]], (12, 1))
    ]
    sources = ["a", "A", "", None]
    labels = [0, 1, 2, None, -7]
    return [
        {
            "point_id": 3 * index - 5,
            "source": sources[index % 4],
            "features": features,
            "label": labels[index % 5],
        }
        for index, features in enumerate([*vectors, *INVALID_VECTORS])
    ]


def centroid_sets() -> list[dict]:
    centroids_by_set = {
        "serving": {
            7: padded_vector(10),
            -2: padded_vector(0),
            9: padded_vector(0, 10),
            11: padded_vector(0, 10),
            12: padded_vector(NAN),
            40: padded_vector(-900),
        },
        "candidate": {
            -2: padded_vector(1),
            0: padded_vector(1),
            7: padded_vector(9, 1),
            8: padded_vector(0, -1e9),
            9: [1.0],
        },
        "codebook": {
            2**40 + index: padded_vector(index % 6 * 2, index // 6 * 2)
            for index in range(36)
        },
        "Serving": {0: padded_vector(3)},
    }
    return [
        {"set_name": name, "cluster_id": cluster_id, "centroid": centroid}
        for name, centroids in centroids_by_set.items()
        for cluster_id, centroid in centroids.items()
    ]


def point_feed() -> list[dict]:
    hour_offsets = [0, 5.999, 6, None, 6, -70, 30, 30, None, 50]
    vectors = [
        padded_vector(9, 1),
        padded_vector(1e30),
        padded_vector(1, 9),
        padded_vector(5, 0),
        padded_vector(0.5, 0.25),
        padded_vector(2, 8),
        padded_vector(11, -1),
    ]
    events = [
        {
            "event_id": index,
            "point_id": [-5, 1, 1000, 1001, 124][index % 5],
            "source": ["b", None][index % 2],
            "event_time": (
                None
                if hour_offsets[index % 9] is None
                else START + timedelta(hours=hour_offsets[index % 9])
            ),
            "arrived_at": START + timedelta(hours=index * 7 % 96),
            "features": features,
            "label": [None, 1][index % 2],
        }
        for index, features in enumerate(
            [*vectors, *vectors[2:], *vectors[2:], *INVALID_VECTORS]
        )
    ]
    return events + events[::3]


def flat_points() -> list[dict]:
    rng = np.random.default_rng(2)
    datasets = {
        "tier2_tier1.csv": [
            (*np.round(rng.normal(size=2) + 6 * (index % 3), 2), index % 3)
            for index in range(40)
        ],
        "TIER2_TIER1.csv": [
            (0, 0, 0),
            (0, -0.0, 1),
            (2, 0, 1),
            (1, 0, None),
            (1e-40, 3e38, 0),
        ],
        'a/b, "größe" 🌱=%20.csv': [(index, 0, None) for index in range(7)],
        "": [(1, 1, 4)],
        "too few": [(1, 2, None), (3, 4, None)],
        "unsound": [(None, 1, 1), (NAN, 1, 2), (INF, -INF, None)],
    }
    rows = [
        (name, *row) for name, dataset_rows in datasets.items() for row in dataset_rows
    ]
    zero_features = dict.fromkeys(("x3", "x4", "x5", "x6", "x7", "x8"), 0.0)
    padded_rows = [
        {
            "point_id": 10 * index - 30,
            "dataset_name": name,
            "x1": x1,
            "x2": x2,
            **zero_features,
            "label": label,
        }
        for index, (name, x1, x2, label) in enumerate(rows)
    ]
    return [*padded_rows[::-1], {"point_id": 10**15, "dataset_name": "unsound"}]


EDGE_CASE_FIELDS = (
    *(
        "1",
        "-2.5",
        "+.5",
        "5.",
        "1e3",
        "1E-400",
        "1e39",
        "1e999",
        "1e",
        "1.5-3",
        ".",
        "-",
        "1.2.3",
        "0x10",
        "1d",
        "1f",
    ),
    *(
        "",
        " ",
        "\r",
        " 7",
        "\t7",
        "7 ",
        "7\r",
        "\r7",
        "abc",
        "1.5abc",
        "nan",
        " NaN ",
        "-inf",
        "Infinity",
        '"1"',
        "１",
    ),
    *(
        "3.0",
        "-3.9",
        "-0.5",
        "16777217",
        "2147483647",
        "2147483648",
        "-2147483648",
        "-2147483649",
        "1 ",
    ),
)


def point_lines() -> list[dict]:
    edge_case_lines = [
        template.format(field)
        for field in EDGE_CASE_FIELDS
        for template in ("{},2,1", "1,{},1", "1,2,{}", "1,{}", "{}")
    ]
    files = {
        "damaged.csv": [
            "x1,x2,label",
            *edge_case_lines,
            "1,2,3,4",
            "1,2,3,note,",
            ",,",
            "x1,x2,label",
        ],
        "tier1 clean.csv": [
            "x1,x2,label\r",
            *(
                f"{index % 3 * 9 + index / 16},{index % 4},{index % 3}\r"
                for index in range(30)
            ),
        ],
        "repeated.csv": ["x1,label", "1,0", "1,1", "", "1,2"],
        "unlabelled.csv": ["x1,label", "1", "2,", "3", "4", "5", "9"],
        "short.csv": ["x1,label", "1", "2"],
        "header only.csv": ["x1,x2,label"],
        "semicolons.csv": ["x1;label", "1;2", "1,2"],
        "blank header.csv": ["", "1,2"],
    }
    return [
        {
            "file_name": name,
            "line_no": 2 * index + (1 if name != "short.csv" else 4),
            "line": line,
        }
        for name, lines in files.items()
        for index, line in enumerate(lines)
    ][::-1]


def dataset_specs() -> list[dict]:
    specs = [("a", 3001, 64, 7), ("a", 40, 1, 40), ("ü/..", 1, 3, 1), ("", 90, 2, 4)]
    specs += [
        ("null", None, 2, 2),
        ("flat", 5, 0, 2),
        ("none", 5, 2, -1),
        ("few", 2, 2, 3),
    ]
    return [
        dict(
            zip(
                ("spec_id", "dataset_name", "n_points", "dimensions", "clusters"),
                (index - 1, *spec),
            )
        )
        for index, spec in enumerate(specs)
    ]


def runs() -> list[dict]:
    rng = np.random.default_rng(3)

    def random_choice(*choices):
        return choices[rng.integers(len(choices))]

    rows = [
        {
            "run_id": index,
            "sweep_id": random_choice(1, 2, 3),
            "host": random_choice("hub", "hub", "Hub", "é"),
            "algorithm_version": random_choice(
                "Serial Baseline",
                "Naive Parallelism",
                "Naive Parallelism",
                'odd, "one"',
            ),
            "dataset_file_name": random_choice(
                "tier3_tier1.csv", "tier1.csv", ' größe 🌱, "b".csv '
            ),
            "started_at": START + timedelta(minutes=int(rng.integers(20))),
            "threads": random_choice(1, 1, 2, 4, 8, 10, 0),
            "n_points": random_choice(12_500, 7, 2_000_000, 0, None),
            "dimensions": random_choice(8, 64, None),
            "clusters": random_choice(5, 5, 8, None),
            "iterations": random_choice(3, 3, 20, 21, None),
            "wall_seconds": random_choice(
                0.125,
                2.675,
                0.0000005,
                1.5,
                1.5,
                rng.random(),
                rng.random(),
                0.0,
                -0.25,
                NAN,
                INF,
                None,
            ),
            "user_seconds": random_choice(0.5, 3.0, NAN, None),
            "system_seconds": random_choice(0.00625, 0.0, None),
            "memory_mb": random_choice(0.125, 0.375, 0.005, 999.995, NAN, None),
            "power": random_choice(
                None,
                {
                    "cpu_w": 1.00005,
                    "gpu_w": 0.0,
                    "package_w": 2.5,
                    "ipc": 1.03125,
                    "thermals": "47.5 C",
                },
                {
                    "cpu_w": -1.0,
                    "gpu_w": INF,
                    "package_w": NAN,
                    "ipc": None,
                    "thermals": "N/A",
                },
                {"package_w": 0.0},
            ),
            "hardware_info": random_choice(
                "A, 8 cores", 'B "fast"\nlittle', "C\rD", " padded ", "", None
            ),
            "status": random_choice("SUCCESS", "ABORTED", None),
        }
        for index in range(400)
    ]
    return rows + rows[::7]


def power_lines() -> list[dict]:
    logs = {
        1: [
            "CPU Power: 1500 mW",
            "GPU Power: 0.4 W",
            "Combined Power (CPU + GPU + ANE): 1900 mW",
            "Package Power: 6.10W",
        ],
        2: [
            "cpu power:\t2 MW | GPU Power: 1 mw",
            "E-CPU Power: 1.2.3 W; P-CPU Power: 5 W; CPU Power: 7. W",
            "CPU Power: -3 W",
        ],
        3: [
            "GPU Power: .5 W",
            "Package Power: . W",
            f"CPU Power: {'9' * 400} W",
            "",
            "x" * 5000 + " GPU Power: 2 W",
        ],
        4: [
            "Package\rPower: 1 W, Package Power (all): 3 W",
            "CPU temperature: 40.50 C, GPU temperature: 60 c",
        ],
        5: [
            "CPU die temperature: 70.0 C",
            "GPU die temperature: 4..5 C",
            "Battery temperature: 99 C",
            "CPU temperature: 1 F",
        ],
        6: [
            "IPC: 1.9 (2.1 insn per cycle)",
            "instructions/cycle = 2.310",
            "1.2.3 Instructions  per\tcycle",
            "ipc=x",
        ],
        7: [
            " python3 1 2 4e2 200 1 1 ",
            "PYTHON 1 2 4 2 1 1",
            "serial_kmeans 4 2 1 1",
            "serial_kmeans 1 4 0 1 1",
        ],
        8: [
            "optimized_parallel_kmeans\t1\t9\t3\t1\t1",
            "launcher python 9 3 1 1",
            "/bin/Python 1 nan 3 1 1",
            "Python 1 1d 3 1 1",
        ],
        9: ["nothing of interest"],
        9999: ["CPU Power: 1 W"],
    }
    rows = [
        {
            "run_id": run_id,
            "line_no": index * 63 - 1,
            "logged_at": (
                None if index == 1 else START + timedelta(seconds=20 - 5 * index)
            ),
            "line": line,
        }
        for run_id, lines in logs.items()
        for index, line in enumerate(lines)
    ]
    return rows + rows[::2] + rows[::4]


def result_record(
    dataset: str = "tier1.csv", seconds: str = "2.000000", **overrides: str
) -> str:
    fields = {
        "version": "Serial Baseline",
        "dataset": dataset,
        "tier": "Tier 1 (Small)",
        "shape": '"12,500 x 8"',
    }
    fields |= {
        "points": "12500",
        "clusters": "5",
        "threads": "1",
        "seconds": seconds,
        "speedup": "N/A",
    }
    fields |= {
        "throughput": "6250.00",
        "iterations": "3",
        "memory": "1.00",
        "power": "Captured via powermetrics",
    }
    fields |= {
        "cpu": "1.0",
        "package": "2.0",
        "energy": "4.0",
        "percent": "99",
        "ipc": "N/A",
        "hardware": '"A, ""B"""',
    }
    return ",".join((fields | {"status": "SUCCESS"} | overrides).values())


def result_lines() -> list[dict]:
    lines = [
        result_record(seconds=seconds)
        for seconds in ("N/A", "3", " 2.5\t", '"1e0"', "0", "", "nan", "1d", "1e999")
    ]
    lines += [
        result_record('" größe 🌱, ""b"".csv "', seconds)
        for seconds in ("4", "-1", "1")
    ]
    lines += [
        result_record(version='"Algorithm_Version"'),
        "",
        "\r",
        "a,b",
        result_record() + ",extra",
        result_record() + "\r",
    ]
    lines += [
        "x,cut.csv,,,,,,7",
        result_record('ti"er,"3_""tier1.csv'),
        result_record(status='"open, to the end'),
    ]
    lines += [
        result_record(points=" +7 ", clusters="5.0", threads="2147483648", version=""),
        result_record(energy="4.05"),
    ]
    files = [
        ("hub", "Serial_Baseline_Results.csv"),
        ("é", "Serial_Baseline_Results.csv"),
        ("Hub", "Other_Results.csv"),
    ]
    return [
        {"host": host, "file_name": name, "line_no": 3 * index + 1, "line": line}
        for file_index, (host, name) in enumerate(files)
        for index, line in enumerate(lines[file_index * 9 :] + lines[: file_index * 9])
    ]


def report_files() -> list[dict]:
    title = "K-MEANS PERFORMANCE ANALYSIS"
    block = (
        f"{title}\nAlgorithm Version : A: B\nDataset File Name:\nNumber of Points: 12,500\nThreads Used: 99999999999\n"
        "Execution Time: 1.5e1 seconds\nSpeedup: N/A\nSpeedup: 2x\nGPU Power: -1 W\nThermals : 4 C\n# Status :"
    )
    contents = [
        "",
        title,
        f"Speedup: 9x\n{block}\n\n{block}",
        block.replace("\n", " \r\n\t"),
        f"   {title}\n{title}\nSpeedup",
    ]
    contents += [
        f"{title} draft\n{title}\nspeedup: 1x\nOld Speedup: 2x\nGPU Power: .5 W\nThermals: N/A\n# Status"
    ]
    return [
        {"file_path": f"reports/{index}.txt", "content": content}
        for index, content in enumerate(contents)
    ]


BUILDERS = (
    points,
    centroid_sets,
    point_feed,
    flat_points,
    point_lines,
    dataset_specs,
    runs,
    power_lines,
    result_lines,
    report_files,
)


def write_all_tables(data_dir: Path) -> None:
    """Write each table as three Parquet files so that related rows are read by different tasks."""
    for builder in BUILDERS:
        for part in range(3):
            write_table(data_dir, builder.__name__, builder()[part::3], part)
