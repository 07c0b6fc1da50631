"""Reference SQL for the many-group jobs over ``samples``, for DuckDB."""

GROUP_MEANS_SQL = """
SELECT sim, group_no, CAST(count(*) AS BIGINT) AS rows, avg(val) AS mean_val FROM samples GROUP BY sim, group_no
"""

GRAND_MEAN_ROWS_SQL = """
SELECT sim, group_no, val, (SELECT avg(val) FROM samples) AS grand_mean FROM samples
"""

HEAD_ROWS_SQL = """
SELECT sim, group_no, val FROM samples ORDER BY sim, group_no, val ASC NULLS FIRST LIMIT 6
"""

RANK_IN_GROUP_SQL = """
SELECT sim, group_no, val,
       CAST(row_number() OVER (PARTITION BY sim, group_no ORDER BY val) AS BIGINT) AS position,
       CAST(count(*) OVER (PARTITION BY sim, group_no) AS BIGINT) AS size
FROM samples WHERE val IS NOT NULL
"""

LABEL_POPULATIONS_SQL = """
SELECT l.label, s.group_no, s.val
FROM samples s JOIN (VALUES (1, 'normal'), (2, 'heavy_tailed'), (3, 'skewed')) AS l(sim, label) ON s.sim = l.sim
"""
