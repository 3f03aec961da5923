"""DuckDB reference queries for the deterministic jobs in `per_dataset`."""

from centroidal.plans.fitting_sql import lloyd
from centroidal.plans.inputs_sql import DATASET_POINTS, inferred_k

_FITS = lloyd(
    f"SELECT dataset_name AS model, point_id AS id, features AS v, label FROM {DATASET_POINTS}"
)

INIT_FIRST_K = f"""
SELECT dataset_name, row_number() OVER (PARTITION BY dataset_name ORDER BY point_id) - 1 AS cluster_id,
       point_id, features AS centroid
FROM {DATASET_POINTS} JOIN (
    SELECT dataset_name, {inferred_k()} AS k FROM {DATASET_POINTS} GROUP BY dataset_name HAVING k <= count(*)
) USING (dataset_name)
QUALIFY cluster_id < k"""

KMEANS_PER_DATASET = (
    f"{_FITS} SELECT model AS dataset_name, * EXCLUDE (model) FROM coordinates"
)

DATASET_ASSIGNMENTS = f"{_FITS} SELECT model AS dataset_name, id AS point_id, cluster_id, sq_distance FROM final"

KMEANS_LABEL_RECOVERY = f"""{_FITS}, cells AS (
    SELECT model, cluster_id, label, count(*) AS n FROM final JOIN members USING (model, id)
    WHERE label IS NOT NULL GROUP BY ALL
), by_cluster AS (
    SELECT model, sum(size) AS n, sum(top) AS top, sum(pairs) AS together, sum(size * (size - 1) / 2) AS a
    FROM (SELECT model, cluster_id, sum(n) AS size, max(n) AS top, sum(n * (n - 1) / 2) AS pairs FROM cells
          GROUP BY ALL)
    GROUP BY ALL
), by_label AS (
    SELECT model, count(*)::INT AS k, sum(size * (size - 1) / 2) AS b
    FROM (SELECT model, label, sum(n) AS size FROM cells GROUP BY ALL) GROUP BY ALL
)
SELECT model AS dataset_name, k, n::BIGINT AS n_labelled, top / n AS purity,
       coalesce((together - expected) / nullif((a + b) / 2 - expected, 0), 1) AS adjusted_rand
FROM (SELECT *, a * b / nullif(n * (n - 1) / 2, 0) AS expected FROM by_cluster JOIN by_label USING (model))"""
