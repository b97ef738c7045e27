"""DuckDB SQL equivalents of the ``clustering`` queries that use predefined initial centres."""

from blotter.plans.common_sql import assign_clusters_sql

_ASSIGNMENTS = assign_clusters_sql("incidents", "start_centres")

_ITERATION_CTES = ", ".join(f"""
    step_{step + 1} AS MATERIALIZED (
        SELECT centre_id, coalesce(avg(p.x), c.x) AS x, coalesce(avg(p.y), c.y) AS y
        FROM step_{step} c LEFT JOIN {assign_clusters_sql("incidents", f"step_{step}")} p USING (centre_id)
        GROUP BY centre_id, c.x, c.y
    )""" for step in range(10))

KMEANS_REFINE = f"""
WITH step_0 AS (SELECT * FROM start_centres), {_ITERATION_CTES}
SELECT centre_id, c.x, c.y, count(incident_id) AS n
FROM step_10 c LEFT JOIN {assign_clusters_sql("incidents", "step_10")} p USING (centre_id) GROUP BY ALL
"""

KMEANS_ASSIGN = f"""
SELECT incident_id, centre_id, distance AS sq_distance
FROM incidents LEFT JOIN {_ASSIGNMENTS} USING (incident_id)
"""

CLUSTER_SIZES = f"""
SELECT centre_id, count(incident_id) AS n, coalesce(sum(distance), 0) AS sse
FROM start_centres LEFT JOIN {_ASSIGNMENTS} USING (centre_id) GROUP BY centre_id
"""

CLUSTER_CATEGORY_SHARES = f"""
SELECT centre_id, category, count(*) AS n,
       n / sum(n) OVER (PARTITION BY centre_id) AS area_share,
       n / sum(n) OVER (PARTITION BY category) AS category_share
FROM {_ASSIGNMENTS} WHERE category IS NOT NULL AND centre_id IS NOT NULL GROUP BY centre_id, category
"""
