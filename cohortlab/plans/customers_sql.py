"""Reference SQL for the customer-study jobs, for DuckDB over views named like the input tables."""

_RECODED = """
  SELECT *, CASE WHEN line IN ('Active', 'Advance') THEN 1 ELSE 0 END AS new_customer,
         CASE WHEN sex IS NULL THEN NULL WHEN sex = 'Male' THEN 1 ELSE 0 END AS sex_male,
         age - 17 AS age_shifted
  FROM customers
"""

PREPARE_CUSTOMERS_SQL = f"""
SELECT cust_id, CAST(new_customer AS INT) AS new_customer, CAST(sex_male AS INT) AS sex_male, age_shifted, csduid,
       hhld_median_inc, population, skin_tone
FROM ({_RECODED}) c
"""

_LONG = f"""
  SELECT new_customer, 'age' AS measure, CAST(age AS DOUBLE) AS value FROM ({_RECODED}) c
  UNION ALL SELECT new_customer, 'hhld_median_inc', CAST(hhld_median_inc AS DOUBLE) FROM ({_RECODED}) c
  UNION ALL SELECT new_customer, 'population', CAST(population AS DOUBLE) FROM ({_RECODED}) c
"""

SEGMENT_PROFILE_SQL = f"""
WITH s AS (SELECT measure, new_customer, count(value) AS n, avg(value) AS mean, var_samp(value) AS variance
           FROM ({_LONG}) l GROUP BY ALL)
SELECT s.measure, CAST(s.new_customer AS INT) AS new_customer, CAST(s.n AS BIGINT) AS n, s.mean, s.variance,
       (SELECT max(mean) FILTER (WHERE new_customer = 1) - max(mean) FILTER (WHERE new_customer = 0)
        FROM s s2 WHERE s2.measure = s.measure) AS mean_gap
FROM s
"""

SEX_BY_SEGMENT_CROSSTAB_SQL = f"""
SELECT CASE WHEN new_customer = 1 THEN 'new' ELSE 'old' END AS segment,
       CAST(sum(CASE WHEN sex_male = 0 THEN 1 ELSE 0 END) AS BIGINT) AS female,
       CAST(sum(CASE WHEN sex_male = 1 THEN 1 ELSE 0 END) AS BIGINT) AS male, CAST(count(*) AS BIGINT) AS "all"
FROM ({_RECODED}) c GROUP BY new_customer
UNION ALL
SELECT 'total', CAST(sum(CASE WHEN sex_male = 0 THEN 1 ELSE 0 END) AS BIGINT),
       CAST(sum(CASE WHEN sex_male = 1 THEN 1 ELSE 0 END) AS BIGINT), CAST(count(*) AS BIGINT)
FROM ({_RECODED}) c
"""

_RATES = """
  SELECT c.skin_tone, s.flags, s.duration,
         CASE WHEN s.duration = 0 THEN NULL ELSE s.flags / s.duration END AS flag_per_duration
  FROM sleep_sessions s LEFT JOIN customers c ON s.cust_id = c.cust_id
"""

FLAG_RATE_BY_SKIN_TONE_SQL = f"""
SELECT skin_tone, CAST(count(*) AS BIGINT) AS sessions, CAST(count(flag_per_duration) AS BIGINT) AS rated,
       avg(flag_per_duration) AS mean_flag_per_duration
FROM ({_RATES}) r GROUP BY skin_tone
"""


def _histogram(values_sql: str, range_by: str, facet: str) -> str:
    """Centred-bin histogram: bins of width (hi - lo) / 29, closed on the right, empty bins included."""
    rb = f"{range_by}, " if range_by else ""
    on = f"v.{range_by} = r.{range_by}" if range_by else "TRUE"
    on_g = f"g.{range_by} = c.{range_by} AND " if range_by else ""
    return f"""
WITH v AS ({values_sql}),
r AS (SELECT {rb}min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 29.0 AS w,
             CASE WHEN max(x) > min(x) THEN 30 ELSE 1 END AS nb FROM v {'GROUP BY ' + range_by if range_by else ''}),
b AS (SELECT v.*, r.lo, r.w, r.nb,
             CASE WHEN r.nb = 1 THEN 1
                  ELSE least(greatest(CAST(ceil((v.x - r.lo) / r.w + (0.5 - 1e-9)) AS INT), 1), r.nb) END AS bin
      FROM v JOIN r ON {on}),
c AS (SELECT {rb}{facet}, bin, count(*) AS cnt FROM b GROUP BY ALL),
g AS (SELECT DISTINCT {rb}{facet}, lo, w, nb, unnest(generate_series(1, nb)) AS bin FROM b)
SELECT g.*, coalesce(c.cnt, 0) AS cnt FROM g LEFT JOIN c
  ON {on_g}g.{facet} IS NOT DISTINCT FROM c.{facet} AND g.bin = c.bin
"""


FLAG_RATE_HISTOGRAM_BY_TONE_SQL = f"""
WITH h AS ({_histogram(f"SELECT skin_tone, flag_per_duration AS x FROM ({_RATES}) r WHERE flag_per_duration IS NOT NULL",
                       "", "skin_tone")})
SELECT CAST(bin AS INT) AS bin, skin_tone,
       CASE WHEN nb = 1 THEN lo ELSE lo + (bin - 1.5) * w END AS xmin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (bin - 0.5) * w END AS xmax,
       CAST(cnt AS BIGINT) AS count,
       CAST(coalesce(sum(cnt) OVER (PARTITION BY bin ORDER BY skin_tone ASC NULLS LAST
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS "offset"
FROM h
"""

SEGMENT_HISTOGRAMS_SQL = f"""
WITH h AS ({_histogram(f"SELECT measure, new_customer, value AS x FROM ({_LONG}) l WHERE value IS NOT NULL",
                       "measure", "new_customer")})
SELECT measure, CAST(new_customer AS INT) AS new_customer, CAST(bin AS INT) AS bin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (bin - 1.5) * w END AS xmin,
       CASE WHEN nb = 1 THEN lo ELSE lo + (bin - 0.5) * w END AS xmax, CAST(cnt AS BIGINT) AS count
FROM h
"""

SEGMENT_BOX_STATS_SQL = f"""
WITH v AS (SELECT measure, new_customer, value AS x FROM ({_LONG}) l WHERE value IS NOT NULL),
q AS (SELECT measure, new_customer, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT q.measure, CAST(q.new_customer AS INT) AS new_customer, CAST(q.n AS BIGINT) AS n, q.q1, q.median, q.q3,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       CAST(sum(CASE WHEN v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1) THEN 1 ELSE 0 END)
            AS BIGINT) AS outliers
FROM q JOIN v ON q.measure = v.measure AND q.new_customer = v.new_customer
GROUP BY q.measure, q.new_customer, q.n, q.q1, q.median, q.q3
"""

ENRICH_CUSTOMERS_SQL = """
WITH place AS (SELECT upper(replace(postcode, ' ', '')) AS code, min(csduid) AS csduid FROM postcodes GROUP BY 1)
SELECT s.cust_id, s.sex, s.dev_id, d.device_name, d.line, d.released, p.csduid, a.hhld_median_inc, a.population,
  CASE WHEN s.birth_date <= DATE '2026-03-31' THEN CAST(date_sub('year', s.birth_date, DATE '2026-03-31') AS DOUBLE) END AS age,
  CASE regexp_extract(s.emoji, '[\U0001F3FB-\U0001F3FF]') WHEN '\U0001F3FB' THEN 'light' WHEN '\U0001F3FC' THEN 'medium_light'
    WHEN '\U0001F3FD' THEN 'medium' WHEN '\U0001F3FE' THEN 'medium_dark' WHEN '\U0001F3FF' THEN 'dark' WHEN '' THEN 'default' END AS skin_tone
FROM signups s
LEFT JOIN (SELECT DISTINCT * FROM devices) d ON d.dev_id = s.dev_id
LEFT JOIN place p ON p.code = upper(replace(s.postcode, ' ', ''))
LEFT JOIN (SELECT DISTINCT * FROM areas) a ON a.csduid = p.csduid
"""
