import random
import re
from itertools import permutations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from centroidal.llm import postings
from centroidal.llm.filter_audit import (
    audit_filters,
    build_posting_lists,
    find_removed_documents,
)
from centroidal.llm.queries import filter_order_audit
from centroidal.llm.queries_sql import FILTER_ORDER_AUDIT
from centroidal.session import create_local_dataframe
from tests.llm.samples import EDGE_CASE_ROWS, documents_frame, sorted_rows, make_prose
from tests.support import assert_same_rows, run_sql

ID_SETS = st.sets(st.integers(-40, 40))


def brute_force(docs: list[tuple], filter_names: str, n_labels: int) -> list[tuple]:
    """Apply the filters sequentially, in every order, to documents given as (partition, failed filters, labels)."""
    rows = []
    for partition in {doc[0] for doc in docs}:
        partition_docs, steps = [doc[1:] for doc in docs if doc[0] == partition], []
        for order in permutations(filter_names):
            remaining = partition_docs
            for step, name in enumerate(order, 1):
                removed, remaining = [doc for doc in remaining if name in doc[0]], [
                    doc for doc in remaining if name not in doc[0]
                ]
                n_redundant = sum(
                    name in failures for failures, _ in partition_docs
                ) - len(removed)
                n_unique = sum(failures == {name} for failures, _ in partition_docs)
                removed_per_label = [
                    sum(bool(labels[i]) for _, labels in removed)
                    for i in range(n_labels)
                ]
                steps.append(
                    (
                        name,
                        (
                            partition,
                            "".join(order),
                            step,
                            len(remaining),
                            len(removed),
                            n_redundant,
                            n_unique,
                            *removed_per_label,
                        ),
                    )
                )
        totals = {
            name: sum(row[4] for step_filter, row in steps if step_filter == name)
            for name in filter_names
        }
        rows += [(*row, totals[name]) for name, row in steps]
    return sorted_rows(rows)


@given(st.lists(ID_SETS, max_size=6), ID_SETS)
def test_posting_list_merges_match_set_operations(id_sets, base_ids):
    union = postings.union([sorted(ids) for ids in id_sets])
    assert union == sorted(set().union(*id_sets))
    assert postings.difference(sorted(base_ids), union) == sorted(
        base_ids.difference(*id_sets)
    )


def test_posting_list_merges_skip_long_runs():
    accesses = []

    class AccessTrackingList(list):
        def __getitem__(self, index):
            accesses.append(index)
            return super().__getitem__(index)

    long_list = AccessTrackingList(range(100_000))
    assert len(postings.union([long_list, [-1, 50_000]])) == 100_001
    assert postings.difference([-1, 70_000], long_list) == [-1]
    assert len(accesses) < 200


@pytest.mark.parametrize("range_rows", [7, 8192])
def test_custom_filters_on_skewed_partition_with_null_and_duplicate_ids(
    spark, range_rows
):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([None, 5, rng.randrange(-(2**63), 2**63)]),
            rng.choice(["hot", "hot", "hot", "Hot", "", None]),
            *rng.choices([True, False, None], k=4),
        )
        for _ in range(400)
    ]
    docs = create_local_dataframe(
        spark,
        rows,
        "doc_id long, flags string, row boolean, part boolean, kept boolean, step boolean",
    )
    filters = {"X": col("row"), "Y": col("part"), "Z": col("kept")}
    actual = audit_filters(
        docs, filters, col("flags"), {"dear": col("step")}, range_rows=range_rows
    )
    reference_docs = [
        (
            row[1] or "",
            {name for name, failed in zip("XYZ", row[2:]) if failed},
            row[5:],
        )
        for row in rows
    ]
    assert actual.columns[-2:] == ["dear_lost", "shapley"]
    assert sorted_rows(actual) == brute_force(reference_docs, "XYZ", 1)


def test_ranges_are_bounded_and_list_the_failing_ids_in_order(spark):
    docs = spark.range(100).select((col("id") * 37 % 100).alias("doc_id"))
    ranges = build_posting_lists(
        docs, [col("doc_id") % 3 == 0], lit("all"), range_rows=10
    ).collect()
    assert max(len(row.doc_ids) for row in ranges) == 10
    assert [
        row.doc_ids[index] for row in sorted(ranges) for index in row.lists[0]
    ] == list(range(0, 100, 3))


def test_removed_documents_match_sequential_filtering(spark):
    rows = [
        (n % 40 or None, [None, "hot", "hot"][n % 3], n if n % 11 else None)
        for n in range(90)
    ] * 2
    divisors = {"even": 2, "never": 1000, "fifth": 5, "third": 3}
    expected = []
    for doc_id, partition, value in rows:
        failures = [
            (step, name)
            for step, name in enumerate(divisors, 1)
            if value and value % divisors[name] == 0
        ]
        expected += [
            (partition or "", doc_id, *first_failure, len(failures) == 1)
            for first_failure in failures[:1]
        ]
    docs = create_local_dataframe(spark, rows, "doc_id bigint, filter string, step int")
    filters = {name: col("step") % divisor == 0 for name, divisor in divisors.items()}
    actual = find_removed_documents(
        docs, filters, col("filter"), range_rows=7
    ).collect()
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)
    assert find_removed_documents(docs.limit(0), filters, col("filter")).isEmpty()


def test_heuristic_filters_on_edge_case_rows(spark, tmp_path):
    tokens = [f"w{i}" for i in range(50)]
    boundary_texts = [
        " ".join(tokens),
        "\x0b".join(tokens[1:]),
        "\xa0".join(tokens),
        "A" + "🙂" * 19,
        "A" + "é" * 18,
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            [
                *boundary_texts,
                " ".join(tokens[:39] + tokens[:21]),
                f"{make_prose(1)} |",
            ],
            20,
        ),
    ]
    labels = [
        (0, 1, 1),
        (6, 1, None),
        (6, 1, 0),
        (7, None, 1),
        (21, 1, 0),
        (None, 1, 1),
        (99, 1, 1),
    ]
    docs = documents_frame(spark, rows).withColumn(
        "source", (col("doc_id") % 2 == 0).cast("string")
    )
    docs.withColumns({"part": lit(1), "toxic": lit(1)}).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_local_dataframe(
        spark, labels, "doc_id bigint, quality int, toxic int"
    ).write.parquet(f"{tmp_path}/labels.parquet")

    def evaluate_document(doc_id: int | None, text: str) -> tuple:
        words = text.encode().split()
        failure_flags = (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(set(text) & set("#$%&*|")),
            any(
                None not in (i, doc_id) and i < doc_id and (other_text or "") == text
                for i, other_text in rows
            ),
        )
        label_flags = [
            doc_id is not None
            and any(row[0] == doc_id and row[i] == 1 for row in labels)
            for i in (1, 2)
        ]
        partition = "" if doc_id is None else str(doc_id % 2 == 0).lower()
        return (
            partition,
            {name for name, failed in zip("ABCDE", failure_flags) if failed},
            label_flags,
        )

    expected = brute_force(
        [evaluate_document(doc_id, text or "") for doc_id, text in rows], "ABCDE", 2
    )
    assert sorted_rows(filter_order_audit(spark, str(tmp_path))) == expected


def test_empty_table_and_no_filters(spark):
    assert (
        audit_filters(
            documents_frame(spark, []), {"A": col("text").isNull()}, col("key")
        ).count()
        == 0
    )
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(documents_frame(spark, []), {}, col("key"))


def test_sample_matches_reference_sql(spark, medium_data):
    assert_same_rows(
        filter_order_audit(spark, medium_data), run_sql(FILTER_ORDER_AUDIT, medium_data)
    )
