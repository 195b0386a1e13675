"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can state.

Each constant is a self-contained query over views named after the input
tables (``sensor_lines``, ``monthly_lines``, ``series_lines``,
``report_lines``, ``regression_rows``). They are written independently of the
Spark jobs, pair-by-pair where the jobs avoid pairs, and the tests compare the
two. ``ORACLE_SQL`` maps query names to them.
"""

from __future__ import annotations

# --- raw lines: selection and cleaning ----------------------------------------

_CSV_LINES = """
csv AS (
  SELECT file_path, file_name, line_no, line FROM sensor_lines WHERE suffix(file_name, '.csv')
)"""

_CLASSIFIED = _CSV_LINES + """,
split AS (
  SELECT *, string_split(regexp_replace(
      regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), ',+$', ''), ',') AS f
  FROM csv
),
fields AS (
  SELECT *, len(f) AS n_fields,
    regexp_replace(regexp_replace(f[1], '^"|"$', '', 'g'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS code,
    regexp_replace(regexp_replace(f[3], '^"|"$', '', 'g'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS ts_text,
    regexp_replace(regexp_replace(f[7], '^"|"$', '', 'g'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f6,
    regexp_replace(regexp_replace(f[8], '^"|"$', '', 'g'), '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS f7
  FROM split
),
kinds AS (
  SELECT *,
    CASE WHEN suffix(code, 'wq') THEN 'wq' WHEN suffix(code, 'met') THEN 'met' END AS kind
  FROM fields
),
sel AS (
  SELECT *,
    CASE kind WHEN 'wq' THEN left(code, length(code) - 2) WHEN 'met' THEN left(code, length(code) - 3) END AS station,
    CASE kind WHEN 'wq' THEN f6 WHEN 'met' THEN f7 END AS temp_text
  FROM kinds
),
timed AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_text, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?$') THEN
      TRY_CAST(printf('%04d-%02d-%02d %02d:%02d:%02d',
        CAST(string_split(string_split(ts_text, ' ')[1], '/')[3] AS INT),
        CAST(string_split(string_split(ts_text, ' ')[1], '/')[1] AS INT),
        CAST(string_split(string_split(ts_text, ' ')[1], '/')[2] AS INT),
        CAST(string_split(string_split(ts_text, ' ')[2], ':')[1] AS INT),
        CAST(string_split(string_split(ts_text, ' ')[2], ':')[2] AS INT),
        COALESCE(CAST(string_split(string_split(ts_text, ' ')[2], ':')[3] AS INT), 0)) AS TIMESTAMP)
    END AS ts,
    regexp_replace(temp_text, '[^0-9.\\-]', '', 'g') AS digits_c,
    regexp_replace(regexp_replace(temp_text, '<[^>]*>', '', 'g'), '[^0-9.\\-]', '', 'g') AS digits_s
  FROM sel
),
classified AS (
  SELECT *,
    CASE WHEN regexp_matches(digits_c, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST(digits_c AS DOUBLE) END AS temp_c,
    CASE WHEN regexp_matches(digits_s, '^-?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN TRY_CAST(digits_s AS DOUBLE) END AS temp_s
  FROM timed
),
outcome AS (
  SELECT *,
    CASE WHEN n_fields < 10 THEN 'too few columns'
         WHEN kind IS NULL THEN 'invalid station code'
         WHEN ts IS NULL OR temp_c IS NULL THEN 'unparseable record' END AS reason
  FROM classified
)"""

SCAN_STATION_FILES_SQL = "WITH" + _CSV_LINES + "\nSELECT file_path, file_name, line_no, line FROM csv"

SELECTED_SENSOR_ROWS_SQL = "WITH" + _CLASSIFIED + """
SELECT file_path, line_no, station, kind, ts_text, temp_text FROM outcome
WHERE n_fields >= 10 AND kind IS NOT NULL"""

COMPAT_READINGS_SQL = "WITH" + _CLASSIFIED + """
SELECT file_path, line_no, station, kind, ts, temp_c FROM outcome WHERE reason IS NULL"""

STANDARD_READINGS_SQL = "WITH" + _CLASSIFIED + """
SELECT file_path, line_no, station, kind, ts, temp_s AS temp_c FROM outcome
WHERE n_fields >= 10 AND kind IS NOT NULL AND ts IS NOT NULL AND temp_s IS NOT NULL"""

REJECTED_LINES_SQL = "WITH" + _CLASSIFIED + """
SELECT file_path, line_no, file_name, line, reason FROM outcome WHERE reason IS NOT NULL"""

REJECTIONS_BY_KIND_SQL = "WITH" + _CLASSIFIED + """,
named AS (
  SELECT reason, regexp_extract(regexp_replace(regexp_replace(file_name, '\\.csv$', ''), '[0-9]+$', ''),
                                '(wq|met|nut)$', 1) AS k
  FROM outcome WHERE reason IS NOT NULL
)
SELECT NULLIF(k, '') AS kind, reason, count(*) AS n FROM named GROUP BY ALL"""

FUSED_FLAGS_SQL = "WITH" + _CLASSIFIED + """
SELECT file_path, line_no, station, kind, temp_text,
       CASE WHEN ts IS NOT NULL THEN temp_c END AS compat_temp,
       CASE WHEN ts IS NOT NULL THEN temp_s END AS standard_temp
FROM outcome
WHERE n_fields >= 10 AND kind IS NOT NULL
  AND (CASE WHEN ts IS NOT NULL THEN temp_c END) IS DISTINCT FROM (CASE WHEN ts IS NOT NULL THEN temp_s END)"""

_MONTHLY = """
SELECT station, kind, CAST(date_trunc('month', ts) AS DATE) AS period,
       CAST(sum(CAST(temp_c AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS mean_temp, count(*) AS n
FROM readings GROUP BY ALL"""

MONTHLY_MEANS_SQL = "WITH" + _CLASSIFIED + """,
readings AS (SELECT station, kind, ts, temp_c FROM outcome WHERE reason IS NULL)""" + _MONTHLY

MONTHLY_MEANS_STANDARD_SQL = "WITH" + _CLASSIFIED + """,
readings AS (SELECT station, kind, ts, temp_s AS temp_c FROM outcome
             WHERE n_fields >= 10 AND kind IS NOT NULL AND ts IS NOT NULL AND temp_s IS NOT NULL)""" + _MONTHLY

WEEKLY_MEANS_SQL = "WITH" + _CLASSIFIED + """,
readings AS (SELECT station, kind, ts, temp_c FROM outcome WHERE reason IS NULL)
SELECT station, kind, CAST(date_trunc('week', ts) AS DATE) AS week_start,
       CAST(sum(CAST(temp_c AS DECIMAL(38, 12))) AS DOUBLE) / count(*) AS mean_temp, count(*) AS n
FROM readings GROUP BY ALL"""

PAIRED_MONTHS_SQL = "WITH" + _CLASSIFIED + """,
readings AS (SELECT station, kind, ts, temp_c FROM outcome WHERE reason IS NULL),
monthly AS (""" + _MONTHLY + """)
SELECT a.station, a.period, a.mean_temp AS air_temp, w.mean_temp AS water_temp, a.n AS n_air, w.n AS n_water
FROM monthly a JOIN monthly w ON a.station = w.station AND a.period = w.period
WHERE a.kind = 'met' AND w.kind = 'wq'"""

FILE_INVENTORY_SQL = "WITH" + _CLASSIFIED + """,
per_file AS (
  SELECT file_path, any_value(file_name) AS file_name, count(*) AS n_lines,
         count(*) FILTER (WHERE reason IS NULL) AS n_readings,
         count(*) FILTER (WHERE reason IS NOT NULL) AS n_rejected
  FROM outcome GROUP BY file_path
),
named AS (
  SELECT *, regexp_replace(file_name, '\\.csv$', '') AS base FROM per_file
),
parts AS (
  SELECT *, regexp_replace(base, '[0-9]+$', '') AS stem, regexp_extract(base, '([0-9]+)$', 1) AS digits FROM named
)
SELECT file_path,
       CASE WHEN regexp_matches(stem, '(wq|met|nut)$') THEN regexp_replace(stem, '(wq|met|nut)$', '') ELSE base END AS station,
       NULLIF(regexp_extract(stem, '(wq|met|nut)$', 1), '') AS kind,
       TRY_CAST(NULLIF(digits, '') AS INT) AS file_year,
       n_lines, n_readings, n_rejected
FROM parts"""

DUPLICATE_READINGS_SQL = "WITH" + _CLASSIFIED + """
SELECT station, kind, ts, count(*) AS n, count(DISTINCT temp_c) AS n_values,
       min(temp_c) AS min_temp, max(temp_c) AS max_temp
FROM outcome WHERE reason IS NULL GROUP BY ALL HAVING count(*) > 1"""

LATE_STARTS_SQL = "WITH" + _CLASSIFIED + """
SELECT station, min(ts) AS first_ts FROM outcome WHERE reason IS NULL
GROUP BY station HAVING min(ts) >= TIMESTAMP '2022-01-01 00:00:00'"""

OUT_OF_YEAR_SQL = "WITH" + _CLASSIFIED + """,
r AS (
  SELECT *, TRY_CAST(NULLIF(regexp_extract(regexp_replace(file_name, '\\.csv$', ''), '([0-9]+)$', 1), '') AS INT) AS file_year
  FROM outcome WHERE reason IS NULL
)
SELECT file_path, line_no, station, kind, file_year, ts FROM r
WHERE file_year IS NOT NULL AND year(ts) <> file_year"""

LATE_ROWS_SQL = "WITH" + _CLASSIFIED + """,
r AS (SELECT file_path, line_no, ts FROM outcome WHERE reason IS NULL),
p AS (
  SELECT *, max(ts) OVER (PARTITION BY file_path ORDER BY line_no
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM r
)
SELECT file_path, line_no, ts, prior_max_ts FROM p WHERE ts < prior_max_ts"""

CONTIGUOUS_YEARS_SQL = "WITH" + _CLASSIFIED + """,
y AS (SELECT DISTINCT station, kind, year(ts) AS year FROM outcome WHERE reason IS NULL),
g AS (SELECT *, year - row_number() OVER (PARTITION BY station, kind ORDER BY year) AS grp FROM y),
runs AS (SELECT station, kind, min(year) AS first_year, max(year) AS last_year FROM g GROUP BY station, kind, grp),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station, kind
                               ORDER BY last_year - first_year DESC, first_year) AS rk
  FROM runs
)
SELECT station, kind, CAST(first_year AS INT) AS first_year, CAST(last_year AS INT) AS last_year,
       CAST(last_year - first_year + 1 AS INT) AS n_years
FROM ranked WHERE rk = 1"""

YEAR_GAPS_SQL = "WITH" + _CSV_LINES + """,
names AS (SELECT DISTINCT file_name FROM csv),
parts AS (
  SELECT regexp_replace(regexp_replace(file_name, '\\.csv$', ''), '[0-9]+$', '') AS stem,
         TRY_CAST(NULLIF(regexp_extract(regexp_replace(file_name, '\\.csv$', ''), '([0-9]+)$', 1), '') AS INT) AS yr
  FROM names
),
files AS (
  SELECT DISTINCT regexp_replace(stem, '(wq|met)$', '') AS station, regexp_extract(stem, '(wq|met)$', 1) AS kind, yr
  FROM parts WHERE regexp_matches(stem, '(wq|met)$') AND yr IS NOT NULL
),
bounds AS (SELECT station, kind, min(yr) AS lo, max(yr) AS hi FROM files GROUP BY ALL),
every AS (SELECT station, kind, unnest(range(lo + 1, hi)) AS missing_year FROM bounds)
SELECT e.station, e.kind, CAST(e.missing_year AS INT) AS missing_year FROM every e
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.station = e.station AND f.kind = e.kind AND f.yr = e.missing_year)"""

# --- monthly text ----------------------------------------------------------------

_SIDES = """
sides AS (
  SELECT regexp_extract(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t([^\\t]*)$', 1) AS station,
         CASE regexp_extract(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t([^\\t]*)$', 2)
              WHEN 'wq' THEN 'water' ELSE 'air' END AS side,
         make_date(CAST(regexp_extract(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t([^\\t]*)$', 4) AS INT),
                   CAST(regexp_extract(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t([^\\t]*)$', 3) AS INT), 1) AS period,
         CAST(regexp_extract(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t([^\\t]*)$', 5) AS DOUBLE) AS mean_temp
  FROM monthly_lines
  WHERE regexp_matches(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t([+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?)$')
    AND CAST(regexp_extract(line, '^([^\\t]*)(wq|met)_([0-9]{1,2})-([0-9]{4})\\t', 3) AS INT) BETWEEN 1 AND 12
)"""

MONTHLY_SIDES_SQL = "WITH" + _SIDES + "\nSELECT station, side, period, mean_temp FROM sides"

_SIDE_VALUES = _SIDES + """,
vals AS (
  SELECT station, side, period, avg(mean_temp) AS mean_temp
  FROM (SELECT DISTINCT station, side, period, mean_temp FROM sides) GROUP BY ALL
)"""

AIR_WATER_INNER_SQL = "WITH" + _SIDE_VALUES + """
SELECT a.station, a.period, a.mean_temp AS air_temp, w.mean_temp AS water_temp
FROM (SELECT * FROM vals WHERE side = 'air') a JOIN (SELECT * FROM vals WHERE side = 'water') w
  ON a.station = w.station AND a.period = w.period"""

AIR_WATER_OUTER_SQL = "WITH" + _SIDE_VALUES + """
SELECT COALESCE(a.station, w.station) AS station, COALESCE(a.period, w.period) AS period,
       a.mean_temp AS air_temp, w.mean_temp AS water_temp
FROM (SELECT * FROM vals WHERE side = 'air') a FULL OUTER JOIN (SELECT * FROM vals WHERE side = 'water') w
  ON a.station = w.station AND a.period = w.period"""

AIR_WATER_OVERLAP_SQL = "WITH" + _SIDES + """,
m AS (SELECT station, period, bool_or(side = 'air') AS a, bool_or(side = 'water') AS w FROM sides GROUP BY ALL)
SELECT station, count(*) FILTER (WHERE a AND w) AS months_paired,
       count(*) FILTER (WHERE a AND NOT w) AS months_air_only,
       count(*) FILTER (WHERE w AND NOT a) AS months_water_only
FROM m GROUP BY station"""

# --- station-month series and trends ----------------------------------------------

_SERIES = """
tok AS (
  SELECT file_path, line_no,
         string_split_regex(regexp_replace(line, '^[ \\t]+|[ \\t]+$', '', 'g'), '[ \\t]+') AS t
  FROM series_lines
),
typed AS (
  SELECT file_path, line_no, t[1] AS station, len(t) AS n,
    CASE WHEN regexp_matches(t[2], '^[0-9]{1,2}-[0-9]{4}$')
              AND CAST(split_part(t[2], '-', 1) AS INT) BETWEEN 1 AND 12
         THEN make_date(CAST(split_part(t[2], '-', 2) AS INT), CAST(split_part(t[2], '-', 1) AS INT), 1)
         WHEN regexp_matches(t[2], '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN CAST(date_trunc('month', TRY_CAST(t[2] AS DATE)) AS DATE) END AS period,
    t[3] AS a, t[4] AS w, t[5] AS r
  FROM tok
),
series AS (
  SELECT file_path, line_no, station, period,
         CASE WHEN a = 'NaN' THEN NULL ELSE TRY_CAST(a AS DOUBLE) END AS air_temp,
         CASE WHEN w = 'NaN' THEN NULL ELSE TRY_CAST(w AS DOUBLE) END AS water_temp,
         CASE WHEN n = 5 AND r <> 'NaN' THEN TRY_CAST(r AS DOUBLE) END AS residual
  FROM typed
  WHERE n IN (4, 5) AND period IS NOT NULL
    AND (a = 'NaN' OR regexp_matches(a, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (w = 'NaN' OR regexp_matches(w, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
    AND (n = 4 OR r = 'NaN' OR regexp_matches(r, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'))
)"""

SERIES_ROWS_SQL = "WITH" + _SERIES + """
SELECT file_path, line_no, station, period, air_temp, water_temp, residual FROM series"""

_SEASONAL = _SERIES + """,
long AS (
  SELECT station, period, 'air_temp' AS variable, air_temp AS value FROM series
  UNION ALL SELECT station, period, 'water_temp', water_temp FROM series
  UNION ALL SELECT station, period, 'residual', residual FROM series
),
pts AS (
  SELECT station, variable, month(period) AS season, period,
         CAST(sum(CAST(value AS DECIMAL(38, 20))) AS DOUBLE) / count(value) AS value
  FROM long WHERE value IS NOT NULL GROUP BY ALL
),
pairs AS (
  SELECT a.station, a.variable, a.season, sign(b.value - a.value) AS sgn,
         (b.value - a.value) / (b.period - a.period) * 365.25 AS slope
  FROM pts a JOIN pts b ON a.station = b.station AND a.variable = b.variable AND a.season = b.season
   AND a.period < b.period
),
ties AS (
  SELECT station, variable, season, sum(t * (t - 1) * (2 * t + 5)) AS tie_term
  FROM (SELECT station, variable, season, value, count(*) AS t FROM pts GROUP BY ALL) GROUP BY ALL
),
seasons AS (
  SELECT p.station, p.variable, p.season, count(*) AS n,
         (SELECT COALESCE(sum(sgn), 0) FROM pairs q
           WHERE q.station = p.station AND q.variable = p.variable AND q.season = p.season) AS s,
         any_value(tie_term) AS tie_term
  FROM pts p JOIN ties USING (station, variable, season) GROUP BY p.station, p.variable, p.season
),
seasons2 AS (
  SELECT *, (n * (n - 1) * (2 * n + 5) - tie_term) / 18.0::DOUBLE AS v FROM seasons WHERE n >= 2
)"""

SEASONAL_POINTS_SQL = "WITH" + _SEASONAL + """
SELECT station, variable, season, period, value FROM pts"""

ELIGIBILITY_SQL = "WITH" + _SERIES + """
SELECT station, count(DISTINCT year(period)) AS n_years, count(DISTINCT year(period)) >= 2 AS eligible
FROM series GROUP BY station"""

KENDALL_SCORE_SQL = "WITH" + _SEASONAL + """
SELECT station, variable, season, n, CAST(s AS BIGINT) AS s FROM seasons2"""

KENDALL_VARIANCE_SQL = "WITH" + _SEASONAL + """
SELECT station, variable, season, n, v AS var_s FROM seasons2"""

KENDALL_VARIANCE_NO_TIES_SQL = "WITH" + _SEASONAL + """
SELECT station, variable, season, n, (n * (n - 1) * (2 * n + 5)) / 18.0::DOUBLE AS var_s FROM seasons2"""

_TOTALS = _SEASONAL + """,
totals AS (
  SELECT station, variable, CAST(sum(s) AS BIGINT) AS s,
         sum(v) AS var_standard, sum(round(CAST(v AS DECIMAL(18, 9)), 2)) AS var_compat,
         avg(s / (n * (n - 1) / 2.0::DOUBLE)) AS tau_compat,
         sum(s) / sum(n * (n - 1) / 2.0::DOUBLE) AS tau_standard
  FROM seasons2 GROUP BY ALL
),
sen AS (SELECT station, variable, count(*) AS n_pairs, median(slope) AS sen_slope FROM pairs GROUP BY ALL)"""

SEASONAL_TAU_COMPAT_SQL = "WITH" + _TOTALS + "\nSELECT station, variable, tau_compat AS tau FROM totals"
SEASONAL_TAU_STANDARD_SQL = "WITH" + _TOTALS + "\nSELECT station, variable, tau_standard AS tau FROM totals"

SIGNIFICANCE_COMPAT_SQL = "WITH" + _TOTALS + """
SELECT station, variable, s, CAST(var_compat AS DOUBLE) AS var_s,
       CASE WHEN var_compat > 0 THEN (s + 1) / sqrt(var_compat) END AS z,
       CASE WHEN var_compat > 0 THEN CASE WHEN abs((s + 1) / sqrt(var_compat)) > 1.96
            THEN 'p value below .05' ELSE 'p value above .05' END END AS significance
FROM totals"""

SIGNIFICANCE_STANDARD_SQL = "WITH" + _TOTALS + """
SELECT station, variable, s, var_standard AS var_s,
       CASE WHEN var_standard > 0 THEN (s - sign(s)) / sqrt(var_standard) END AS z,
       CASE WHEN var_standard > 0 THEN
         CASE WHEN abs((s - sign(s)) / sqrt(var_standard)) > 2.576 THEN 'p value below .01'
              WHEN abs((s - sign(s)) / sqrt(var_standard)) > 1.96 THEN 'p value below .05'
              ELSE 'p value above .05' END END AS significance
FROM totals"""

SEN_SLOPE_SQL = "WITH" + _TOTALS + "\nSELECT station, variable, n_pairs, sen_slope FROM sen"

_MANN_KENDALL = _TOTALS + """,
stations AS (SELECT station, count(DISTINCT year(period)) AS n_years FROM series GROUP BY station),
spine AS (
  SELECT station, n_years, unnest(['air_temp', 'water_temp', 'residual']) AS variable FROM stations
),
joined AS (
  SELECT sp.station, sp.variable, sp.n_years, t.s, t.var_standard, CAST(t.var_compat AS DOUBLE) AS var_compat,
         t.tau_compat, t.tau_standard, se.sen_slope
  FROM spine sp LEFT JOIN totals t USING (station, variable) LEFT JOIN sen se USING (station, variable)
)"""

MANN_KENDALL_COMPAT_SQL = "WITH" + _MANN_KENDALL + """,
st AS (
  SELECT *, CASE WHEN n_years < 2 THEN 'insufficient'
                 WHEN s IS NULL OR NOT var_compat > 0 THEN 'degenerate' ELSE 'ok' END AS status
  FROM joined
)
SELECT station, variable, status,
       CASE WHEN status = 'ok' THEN s END AS s,
       CASE WHEN status = 'ok' THEN var_compat END AS var_s,
       CASE WHEN status = 'ok' THEN tau_compat END AS tau,
       CASE WHEN status = 'ok' THEN (s + 1) / sqrt(var_compat) END AS z,
       CASE WHEN status = 'ok' THEN sen_slope END AS sen_slope,
       CASE WHEN status = 'ok' THEN CASE WHEN abs((s + 1) / sqrt(var_compat)) > 1.96
            THEN 'p value below .05' ELSE 'p value above .05' END END AS significance
FROM st"""

MANN_KENDALL_STANDARD_SQL = "WITH" + _MANN_KENDALL + """,
st AS (
  SELECT *, CASE WHEN n_years < 2 THEN 'insufficient'
                 WHEN s IS NULL OR NOT var_standard > 0 THEN 'degenerate' ELSE 'ok' END AS status,
         (s - sign(s)) / sqrt(var_standard) AS zz
  FROM joined
)
SELECT station, variable, status,
       CASE WHEN status = 'ok' THEN s END AS s,
       CASE WHEN status = 'ok' THEN var_standard END AS var_s,
       CASE WHEN status = 'ok' THEN tau_standard END AS tau,
       CASE WHEN status = 'ok' THEN zz END AS z,
       CASE WHEN status = 'ok' THEN sen_slope END AS sen_slope,
       CASE WHEN status = 'ok' THEN CASE WHEN abs(zz) > 2.576 THEN 'p value below .01'
            WHEN abs(zz) > 1.96 THEN 'p value below .05' ELSE 'p value above .05' END END AS significance
FROM st"""

TREND_STATUS_COUNTS_SQL = "WITH trends AS (" + MANN_KENDALL_COMPAT_SQL + """)
SELECT variable, status, count(*) AS n FROM trends GROUP BY ALL"""

TOP_TRENDS_BY_Z_SQL = "WITH trends AS (" + MANN_KENDALL_STANDARD_SQL + """),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY abs(z) DESC, station, variable) AS rank FROM trends WHERE status = 'ok'
)
SELECT CAST(rank AS INT) AS rank, station, variable, s, tau, z, sen_slope, significance
FROM ranked WHERE rank <= 10"""

CLASS_COUNTS_STANDARD_SQL = "WITH trends AS (" + MANN_KENDALL_STANDARD_SQL + """),
ok AS (SELECT * FROM trends WHERE status = 'ok'),
c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE significance LIKE '%below%' AND z > 0) AS pos,
         count(*) FILTER (WHERE significance LIKE '%below%' AND z < 0) AS neg
  FROM ok
)
SELECT 'Significant Positive Trend' AS trend_class, pos AS n, CASE WHEN total > 0 THEN 100.0 * pos / total END AS pct FROM c
UNION ALL SELECT 'Significant Negative Trend', neg, CASE WHEN total > 0 THEN 100.0 * neg / total END FROM c
UNION ALL SELECT 'No Significant Trend', total - pos - neg,
                 CASE WHEN total > 0 THEN 100.0 * (total - pos - neg) / total END FROM c"""

MEDIAN_SLOPE_STANDARD_SQL = "WITH trends AS (" + MANN_KENDALL_STANDARD_SQL + """)
SELECT variable, median(sen_slope) AS median_sen_slope FROM trends WHERE status = 'ok' GROUP BY variable"""

# --- saved trend reports -------------------------------------------------------------

_REPORT = """
parsed AS (
  SELECT file_path, line_no,
    regexp_extract(line, '^([^\\t ]+)(\\t| +)(airTempC|waterTempC|waterTempCwAirRemoved), ', 1) AS station,
    CASE regexp_extract(line, '^([^\\t ]+)(\\t| +)(airTempC|waterTempC|waterTempCwAirRemoved), ', 3)
      WHEN 'airTempC' THEN 'air_temp' WHEN 'waterTempC' THEN 'water_temp' ELSE 'residual' END AS variable,
    regexp_matches(line, '^[^\\t ]+(\\t| +)(airTempC|waterTempC|waterTempCwAirRemoved), Insufficient data$') AS insufficient,
    regexp_extract(line, 'Total S=([^,]*), T=([^,]*), Z=([^,]*), Sen=([^,]*), (.+)$', 1) AS s_t,
    regexp_extract(line, 'Total S=([^,]*), T=([^,]*), Z=([^,]*), Sen=([^,]*), (.+)$', 2) AS t_t,
    regexp_extract(line, 'Total S=([^,]*), T=([^,]*), Z=([^,]*), Sen=([^,]*), (.+)$', 3) AS z_t,
    regexp_extract(line, 'Total S=([^,]*), T=([^,]*), Z=([^,]*), Sen=([^,]*), (.+)$', 4) AS sen_t,
    regexp_extract(line, 'Total S=([^,]*), T=([^,]*), Z=([^,]*), Sen=([^,]*), (.+)$', 5) AS label
  FROM report_lines
  WHERE regexp_matches(line, '^[^\\t ]+(\\t| +)(airTempC|waterTempC|waterTempCwAirRemoved), (Total S=(-?[0-9.]+|NaN|-?Infinity), T=(-?[0-9.]+|NaN|-?Infinity), Z=(-?[0-9.]+|NaN|-?Infinity), Sen=(-?[0-9.]+|NaN|-?Infinity), .+|Insufficient data)$')
),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station, variable ORDER BY file_path DESC, line_no DESC) AS rk
                 FROM parsed) WHERE rk = 1
),
report AS (
  SELECT station, variable,
    CASE WHEN insufficient THEN 'insufficient'
         WHEN NOT isfinite(CAST(t_t AS DOUBLE)) OR NOT isfinite(CAST(z_t AS DOUBLE)) THEN 'degenerate'
         ELSE 'ok' END AS status,
    s_t, t_t, z_t, sen_t, label
  FROM latest
),
trends AS (
  SELECT station, variable, status,
         CASE WHEN status = 'ok' THEN CAST(CAST(s_t AS DOUBLE) AS BIGINT) END AS s,
         CASE WHEN status = 'ok' THEN CAST(t_t AS DOUBLE) END AS tau,
         CASE WHEN status = 'ok' THEN CAST(z_t AS DOUBLE) END AS z,
         CASE WHEN status = 'ok' THEN CAST(sen_t AS DOUBLE) END AS sen_slope,
         CASE WHEN status = 'ok' THEN label END AS significance
  FROM report
)"""

TREND_REPORT_ROWS_SQL = "WITH" + _REPORT + "\nSELECT * FROM trends"

TOP_TRENDS_BY_TAU_SQL = "WITH" + _REPORT + """,
ranked AS (
  SELECT *, row_number() OVER (ORDER BY abs(tau) DESC, station, variable) AS rank FROM trends WHERE status = 'ok'
)
SELECT CAST(rank AS INT) AS rank, station, variable, s, tau, z, sen_slope, significance
FROM ranked WHERE rank <= 10"""

CLASS_COUNTS_COMPAT_SQL = "WITH" + _REPORT + """,
ok AS (SELECT *, CASE WHEN sign(tau) <> 0 THEN sign(tau) ELSE sign(z) END AS dir FROM trends WHERE status = 'ok'),
c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE significance LIKE '%below%' AND dir > 0) AS pos,
         count(*) FILTER (WHERE significance LIKE '%below%' AND dir < 0) AS neg
  FROM ok
)
SELECT 'Significant Positive Trend' AS trend_class, pos AS n, CASE WHEN total > 0 THEN 100.0 * pos / total END AS pct FROM c
UNION ALL SELECT 'Significant Negative Trend', neg, CASE WHEN total > 0 THEN 100.0 * neg / total END FROM c
UNION ALL SELECT 'No Significant Trend', total - pos - neg,
                 CASE WHEN total > 0 THEN 100.0 * (total - pos - neg) / total END FROM c"""

MEDIAN_SLOPE_COMPAT_SQL = "WITH" + _REPORT + """
SELECT variable, median(sen_slope) AS median_sen_slope FROM trends WHERE status = 'ok' GROUP BY variable"""

# --- regression input -------------------------------------------------------------------

_COUNTED = """
counted AS (
  SELECT * FROM regression_rows
  WHERE air_temp IS NOT NULL AND water_temp IS NOT NULL AND NOT isnan(air_temp) AND NOT isnan(water_temp)
)"""

PEARSON_SQL = "WITH" + _COUNTED + """
SELECT count(*) AS n,
       CASE WHEN var_pop(air_temp) > 0 AND var_pop(water_temp) > 0 THEN corr(air_temp, water_temp) END AS r
FROM counted"""

PEARSON_BY_STATION_SQL = "WITH" + _COUNTED + """
SELECT station, count(*) AS n,
       CASE WHEN var_pop(air_temp) > 0 AND var_pop(water_temp) > 0 THEN corr(air_temp, water_temp) END AS r
FROM counted GROUP BY station"""

LINE_FIT_SQL = "WITH" + _COUNTED + """
SELECT count(*) AS n,
       CASE WHEN var_pop(air_temp) > 0 THEN regr_slope(water_temp, air_temp) END AS slope,
       CASE WHEN var_pop(air_temp) > 0 THEN regr_intercept(water_temp, air_temp) END AS intercept
FROM counted"""

RESIDUALS_SQL = "WITH" + _COUNTED + """,
fit AS (
  SELECT CASE WHEN var_pop(air_temp) > 0 THEN regr_slope(water_temp, air_temp) END AS slope,
         CASE WHEN var_pop(air_temp) > 0 THEN regr_intercept(water_temp, air_temp) END AS intercept
  FROM counted
)
SELECT station, date, air_temp, water_temp,
       CASE WHEN air_temp IS NOT NULL AND water_temp IS NOT NULL AND NOT isnan(air_temp) AND NOT isnan(water_temp)
            THEN water_temp - (intercept + slope * air_temp) END AS residual
FROM regression_rows, fit"""

NORMALIZED_LINES_SQL = """
SELECT file_path, line_no,
       regexp_replace(regexp_replace(line, '^[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+|[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+$', '', 'g'),
                      '[\\s\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}\\x1c-\\x1f]+', '\t', 'g') AS line
FROM series_lines"""

ORACLE_SQL = {
    "scan_station_files": SCAN_STATION_FILES_SQL,
    "select_sensor_rows": SELECTED_SENSOR_ROWS_SQL,
    "clean_readings_compat": COMPAT_READINGS_SQL,
    "clean_readings_standard": STANDARD_READINGS_SQL,
    "rejected_rows": REJECTED_LINES_SQL,
    "rejection_summary": REJECTIONS_BY_KIND_SQL,
    "fused_flag_values": FUSED_FLAGS_SQL,
    "downsample_monthly_means": MONTHLY_MEANS_SQL,
    "downsample_monthly_means_standard": MONTHLY_MEANS_STANDARD_SQL,
    "weekly_means": WEEKLY_MEANS_SQL,
    "paired_months_from_raw": PAIRED_MONTHS_SQL,
    "station_file_inventory": FILE_INVENTORY_SQL,
    "duplicate_readings": DUPLICATE_READINGS_SQL,
    "late_starting_stations": LATE_STARTS_SQL,
    "out_of_year_rows": OUT_OF_YEAR_SQL,
    "late_rows": LATE_ROWS_SQL,
    "contiguous_year_span": CONTIGUOUS_YEARS_SQL,
    "station_year_gaps": YEAR_GAPS_SQL,
    "split_monthly_by_kind": MONTHLY_SIDES_SQL,
    "join_air_water": AIR_WATER_INNER_SQL,
    "join_air_water_outer": AIR_WATER_OUTER_SQL,
    "air_water_overlap": AIR_WATER_OVERLAP_SQL,
    "read_series_text": SERIES_ROWS_SQL,
    "seasonal_series": SEASONAL_POINTS_SQL,
    "trend_eligibility": ELIGIBILITY_SQL,
    "kendall_score": KENDALL_SCORE_SQL,
    "kendall_variance": KENDALL_VARIANCE_SQL,
    "kendall_variance_no_ties": KENDALL_VARIANCE_NO_TIES_SQL,
    "seasonal_tau_compat": SEASONAL_TAU_COMPAT_SQL,
    "seasonal_tau_standard": SEASONAL_TAU_STANDARD_SQL,
    "trend_significance_compat": SIGNIFICANCE_COMPAT_SQL,
    "trend_significance_standard": SIGNIFICANCE_STANDARD_SQL,
    "sen_slope": SEN_SLOPE_SQL,
    "seasonal_mann_kendall_compat": MANN_KENDALL_COMPAT_SQL,
    "seasonal_mann_kendall_standard": MANN_KENDALL_STANDARD_SQL,
    "trend_status_counts": TREND_STATUS_COUNTS_SQL,
    "top_trends_by_z": TOP_TRENDS_BY_Z_SQL,
    "trend_class_counts_standard": CLASS_COUNTS_STANDARD_SQL,
    "median_slope_standard": MEDIAN_SLOPE_STANDARD_SQL,
    "read_trend_report": TREND_REPORT_ROWS_SQL,
    "top_trends_by_tau": TOP_TRENDS_BY_TAU_SQL,
    "trend_class_counts_compat": CLASS_COUNTS_COMPAT_SQL,
    "median_slope_compat": MEDIAN_SLOPE_COMPAT_SQL,
    "air_water_pearson": PEARSON_SQL,
    "pearson_by_station": PEARSON_BY_STATION_SQL,
    "fit_air_water_line": LINE_FIT_SQL,
    "regress_out_air_effect": RESIDUALS_SQL,
    "normalize_series_text": NORMALIZED_LINES_SQL,
}
