"""Reference SQL for the model jobs, written for DuckDB over the input tables as views.

Each constant states what one job returns, independently of the Spark plan, and the
tests compare the job with it. The CTEs below are shared building blocks.
"""

from __future__ import annotations


def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


# created: a date, optionally a clock time with a fraction and an ignored zone suffix.
_CREATED = (
    r"CASE WHEN regexp_full_match(created, '\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?') "
    r"THEN try_cast(regexp_extract(created, '^(\d{4}-\d{2}-\d{2})', 1) || ' ' || "
    r"coalesce(nullif(regexp_extract(created, '^\d{4}-\d{2}-\d{2}[T ](\d{2}:\d{2}:\d{2}(\.\d+)?)', 1), ''), '00:00:00') "
    r"AS TIMESTAMP) END"
)

_TIEBREAK = (
    "title ASC NULLS LAST, company ASC NULLS LAST, location ASC NULLS LAST, salary_max ASC NULLS LAST, "
    "salary_min ASC NULLS LAST, description ASC NULLS LAST, created ASC NULLS LAST, category ASC NULLS LAST, "
    "redirect_url ASC NULLS LAST"
)

MODEL_COLS = "posting_id, title, company, location, salary_max, salary_min, description, created, category, redirect_url, loaded_at"
RAW_COLS = "posting_id, title, company, location, salary_min, salary_max, description, created, category, redirect_url, loaded_at"
CURRENT_COLS = MODEL_COLS + ", valid_from, valid_to"

TYPED_CTE = f"""typed AS (
  SELECT posting_id, title, company, location, {_clean('salary_min')} AS salary_min,
         {_clean('salary_max')} AS salary_max, description, {_CREATED} AS created,
         category, redirect_url, loaded_at
  FROM raw_postings)"""

LATEST_CTE = f"""latest AS (
  SELECT {MODEL_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id ORDER BY loaded_at DESC, {_TIEBREAK}) AS rn FROM typed)
  WHERE rn = 1)"""

STORED_HISTORY_CTE = f"""hist AS (
  SELECT posting_id, title, company, location, {_clean('salary_max')} AS salary_max,
         {_clean('salary_min')} AS salary_min, description, {_CREATED} AS created, category, redirect_url,
         loaded_at, scd_id, updated_at, valid_from, valid_to
  FROM posting_history)"""

# History rebuilt from the capture log: one version per run whose tracked columns changed.
REBUILT_HISTORY_CTE = f"""runs AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY posting_id, loaded_at ORDER BY {_TIEBREAK}) AS rn
    FROM typed WHERE posting_id IS NOT NULL)
  WHERE rn = 1),
marked AS (
  SELECT *, lag(salary_min) OVER w AS p_min, lag(salary_max) OVER w AS p_max,
         lag(description) OVER w AS p_desc, row_number() OVER w AS k
  FROM runs WINDOW w AS (PARTITION BY posting_id ORDER BY loaded_at)),
starts AS (
  SELECT * FROM marked
  WHERE k = 1 OR p_min IS DISTINCT FROM salary_min OR p_max IS DISTINCT FROM salary_max
        OR p_desc IS DISTINCT FROM description),
hist AS (
  SELECT {MODEL_COLS},
         md5(posting_id || '|' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id,
         loaded_at AS updated_at, loaded_at AS valid_from,
         lead(loaded_at) OVER (PARTITION BY posting_id ORDER BY loaded_at) AS valid_to
  FROM starts)"""

CURRENT_CTE = f"""cur AS (SELECT {CURRENT_COLS} FROM hist WHERE valid_to IS NULL)"""

ENRICHED_CTE = """enriched AS (
  SELECT *, round((salary_min + salary_max) / 2, 0) AS salary_midpoint,
         CASE WHEN salary_max >= 150000 THEN 'Senior' WHEN salary_max >= 120000 THEN 'Mid-Level'
              ELSE 'Junior' END AS experience_level,
         substring(description, 1, 100) AS description_preview
  FROM cur WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL)"""

_FACT = f"WITH {STORED_HISTORY_CTE},\n{CURRENT_CTE},\n{ENRICHED_CTE}\n"

_CATEGORY_MART_SELECT = """SELECT category, count(*)::BIGINT AS posting_count, count(DISTINCT company)::BIGINT AS company_count,
       round(avg(salary_midpoint), 0) AS avg_salary, round(min(salary_min), 0) AS min_salary,
       round(max(salary_max), 0) AS max_salary, round(avg(salary_max - salary_min), 0) AS avg_range
FROM enriched GROUP BY category"""

TYPED_CAPTURES = f"WITH {TYPED_CTE}\nSELECT * FROM typed"

LATEST_CAPTURE_PER_POSTING = f"WITH {TYPED_CTE},\n{LATEST_CTE}\nSELECT * FROM latest"

CURRENT_POSTINGS = f"WITH {STORED_HISTORY_CTE},\n{CURRENT_CTE}\nSELECT * FROM cur"

ENRICHED_POSTINGS = _FACT + "SELECT * FROM enriched"

AGG_POSTINGS_BY_CATEGORY = _FACT + _CATEGORY_MART_SELECT

CATEGORY_CHART_SERIES = (
    _FACT
    + f""", mart AS ({_CATEGORY_MART_SELECT})
SELECT category, posting_count, (rank() OVER (ORDER BY posting_count))::INTEGER AS position FROM mart"""
)

EXPERIENCE_LEVEL_MIX = (
    _FACT
    + """, c AS (SELECT category, experience_level, count(*)::BIGINT AS postings FROM enriched GROUP BY ALL)
SELECT category, experience_level, postings,
       postings / sum(postings) OVER (PARTITION BY category) AS share FROM c"""
)

CATEGORY_REPORT_FROM_CAPTURES = (
    f"WITH {TYPED_CTE},\n{REBUILT_HISTORY_CTE},\n{CURRENT_CTE},\n{ENRICHED_CTE}\n" + _CATEGORY_MART_SELECT
)

SCD2_HISTORY_FROM_CAPTURES = f"WITH {TYPED_CTE},\n{REBUILT_HISTORY_CTE}\nSELECT * FROM hist"

SALARY_CHANGE_LOG = f"""WITH {TYPED_CTE},
{REBUILT_HISTORY_CTE},
steps AS (
  SELECT posting_id, valid_from AS changed_at,
         lag(salary_min) OVER w AS old_salary_min, salary_min AS new_salary_min,
         lag(salary_max) OVER w AS old_salary_max, salary_max AS new_salary_max,
         row_number() OVER w AS k
  FROM hist WINDOW w AS (PARTITION BY posting_id ORDER BY valid_from))
SELECT posting_id, changed_at, old_salary_min, new_salary_min, old_salary_max, new_salary_max
FROM steps
WHERE k > 1 AND (old_salary_min IS DISTINCT FROM new_salary_min OR old_salary_max IS DISTINCT FROM new_salary_max)"""

_DIM = """WITH {typed},
{latest}
SELECT {key}, count(*)::BIGINT AS posting_count, count(DISTINCT {other})::BIGINT AS {other}_count,
       round(avg(salary_max), 0) AS avg_salary_max, round(avg(salary_min), 0) AS avg_salary_min
FROM latest WHERE {key} IS NOT NULL GROUP BY {key}"""

DIM_COMPANIES = _DIM.format(typed=TYPED_CTE, latest=LATEST_CTE, key="company", other="category")
DIM_CATEGORIES = _DIM.format(typed=TYPED_CTE, latest=LATEST_CTE, key="category", other="company")

COMPANIES_RANKED = f"""WITH dim AS ({DIM_COMPANIES})
SELECT *, (rank() OVER (ORDER BY posting_count DESC))::INTEGER AS posting_rank FROM dim"""

_METRICS = "count(posting_id)::BIGINT AS active_postings, avg((salary_min + salary_max) / 2) AS avg_salary"

METRIC_AVG_SALARY = _FACT + "SELECT avg((salary_min + salary_max) / 2) AS avg_salary FROM enriched"
METRIC_ACTIVE_POSTINGS = _FACT + "SELECT count(posting_id)::BIGINT AS active_postings FROM enriched"


def _by_grain(grain: str) -> str:
    expr = "CAST(created AS DATE)" if grain == "day" else f"CAST(date_trunc('{grain}', created) AS DATE)"
    return _FACT + f"SELECT {expr} AS metric_time__{grain}, {_METRICS} FROM enriched GROUP BY 1"


METRICS_BY_DAY = _by_grain("day")
METRICS_BY_WEEK = _by_grain("week")
METRICS_BY_MONTH = _by_grain("month")
METRICS_BY_QUARTER = _by_grain("quarter")
METRICS_BY_YEAR = _by_grain("year")
METRICS_BY_COMPANY = _FACT + f"SELECT company, {_METRICS} FROM enriched GROUP BY company"
METRICS_BY_CATEGORY = _FACT + f"SELECT category, {_METRICS} FROM enriched GROUP BY category"
METRICS_BY_POSTING = _FACT + f"SELECT posting_id, {_METRICS} FROM enriched GROUP BY posting_id"
METRICS_BY_CATEGORY_AND_MONTH = (
    _FACT + f"SELECT category, CAST(date_trunc('month', created) AS DATE) AS metric_time__month, {_METRICS} "
    "FROM enriched GROUP BY 1, 2"
)
METRICS_ON_SPINE = (
    _FACT
    + f""", daily AS (SELECT CAST(created AS DATE) AS d, {_METRICS} FROM enriched GROUP BY 1),
spine AS (SELECT CAST(range AS DATE) AS date_day FROM range(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 DAY))
SELECT date_day, coalesce(active_postings, 0)::BIGINT AS active_postings, avg_salary
FROM spine LEFT JOIN daily ON daily.d = spine.date_day"""
)

CHECK_NOT_NULL = f"""WITH {TYPED_CTE},
{LATEST_CTE}
SELECT relation, column_name, failing_rows, failing_rows = 0 AS passed FROM (
  SELECT 'raw' AS relation, 'posting_id' AS column_name, count(*) FILTER (WHERE posting_id IS NULL)::BIGINT AS failing_rows FROM raw_postings
  UNION ALL SELECT 'raw', 'title', count(*) FILTER (WHERE title IS NULL) FROM raw_postings
  UNION ALL SELECT 'raw', 'loaded_at', count(*) FILTER (WHERE loaded_at IS NULL) FROM raw_postings
  UNION ALL SELECT 'typed', 'posting_id', count(*) FILTER (WHERE posting_id IS NULL) FROM typed
  UNION ALL SELECT 'typed', 'title', count(*) FILTER (WHERE title IS NULL) FROM typed
  UNION ALL SELECT 'deduplicated', 'posting_id', count(*) FILTER (WHERE posting_id IS NULL) FROM latest
  UNION ALL SELECT 'deduplicated', 'title', count(*) FILTER (WHERE title IS NULL) FROM latest)"""

CHECK_UNIQUE = f"""WITH {TYPED_CTE},
{LATEST_CTE}
SELECT posting_id, count(*)::BIGINT AS n FROM latest WHERE posting_id IS NOT NULL
GROUP BY posting_id HAVING count(*) > 1"""

CHECK_FRESHNESS = """SELECT max_loaded_at, age_seconds,
  CASE WHEN age_seconds > 48 * 3600 THEN 'error' WHEN age_seconds > 24 * 3600 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT max(loaded_at) AS max_loaded_at,
             floor(epoch_us(TIMESTAMP '2026-06-01 12:00:00' - max(loaded_at)) / 1000000)::BIGINT AS age_seconds
      FROM raw_postings)"""

SALARY_ANOMALIES = """SELECT posting_id, loaded_at, salary_min, salary_max, issue FROM (
  SELECT *, unnest([
    CASE WHEN isnan(salary_min) OR isnan(salary_max) THEN 'nan' END,
    CASE WHEN (salary_min IS NULL) <> (salary_max IS NULL) THEN 'one_bound_missing' END,
    CASE WHEN NOT isnan(salary_min) AND NOT isnan(salary_max) AND salary_min > salary_max THEN 'inverted' END,
    CASE WHEN NOT isnan(salary_min) AND NOT isnan(salary_max) AND salary_min = salary_max THEN 'zero_range' END,
    CASE WHEN (NOT isnan(salary_min) AND salary_min < 1000) OR (NOT isnan(salary_max) AND salary_max < 1000)
         THEN 'below_1000' END]) AS issue
  FROM raw_postings)
WHERE issue IS NOT NULL"""

POSTING_LIFECYCLE = """SELECT posting_id, min(loaded_at) AS first_seen, max(loaded_at) AS last_seen,
       count(DISTINCT loaded_at)::BIGINT AS runs_seen, count(*)::BIGINT AS captures
FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY posting_id"""

CAPTURES_PER_RUN = """WITH firsts AS (
  SELECT first_run, count(*)::BIGINT AS new_postings FROM (
    SELECT posting_id, min(loaded_at) AS first_run FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY 1)
  GROUP BY 1)
SELECT r.loaded_at, count(*)::BIGINT AS captures, count(DISTINCT posting_id)::BIGINT AS postings,
       coalesce(any_value(f.new_postings), 0)::BIGINT AS new_postings,
       count(*) FILTER (WHERE posting_id IS NULL)::BIGINT AS null_ids
FROM raw_postings r LEFT JOIN firsts f ON f.first_run = r.loaded_at
GROUP BY r.loaded_at"""

DUPLICATE_CAPTURES = f"""SELECT {RAW_COLS}, count(*)::BIGINT AS copies FROM raw_postings
GROUP BY ALL HAVING count(*) >= 2"""

FIRST_CAPTURES = f"""SELECT {RAW_COLS} FROM raw_postings r
WHERE posting_id IS NULL
   OR loaded_at = (SELECT min(loaded_at) FROM raw_postings x WHERE x.posting_id = r.posting_id)"""

UNPARSED_CREATED = f"""SELECT posting_id, loaded_at, created FROM raw_postings
WHERE created IS NOT NULL AND ({_CREATED}) IS NULL"""

HISTORY_AS_OF = """SELECT * FROM posting_history
WHERE valid_from <= TIMESTAMP '2026-05-01 00:00:00'
  AND (valid_to IS NULL OR TIMESTAMP '2026-05-01 00:00:00' < valid_to)"""

HISTORY_AT_MONTH_STARTS = f"""WITH {STORED_HISTORY_CTE},
instants AS (SELECT unnest([TIMESTAMP '2026-03-01', TIMESTAMP '2026-04-01', TIMESTAMP '2026-05-01',
                            TIMESTAMP '2026-06-01']) AS as_of)
SELECT as_of, category, count(*)::BIGINT AS postings, avg(salary_max) AS avg_salary_max
FROM hist JOIN instants ON valid_from <= as_of AND (valid_to IS NULL OR as_of < valid_to)
GROUP BY as_of, category"""

VERSION_COUNTS = """SELECT posting_id, count(*)::BIGINT AS versions, min(valid_from) AS first_valid_from,
       max(valid_from) AS last_valid_from, count(*) FILTER (WHERE valid_to IS NULL)::BIGINT AS open_versions
FROM posting_history GROUP BY posting_id"""

STALE_OPEN_TITLES = f"""WITH {TYPED_CTE},
{LATEST_CTE}
SELECT h.posting_id, h.valid_from, h.title AS history_title, l.title AS latest_title, l.loaded_at AS latest_loaded_at
FROM posting_history h JOIN latest l ON l.posting_id = h.posting_id
WHERE h.valid_to IS NULL AND h.title IS DISTINCT FROM l.title"""

ABSENT_OPEN_POSTINGS = """WITH seen AS (SELECT posting_id, max(loaded_at) AS last_seen FROM raw_postings GROUP BY posting_id)
SELECT h.posting_id, h.valid_from, s.last_seen
FROM posting_history h LEFT JOIN seen s ON s.posting_id = h.posting_id
WHERE h.valid_to IS NULL AND (s.last_seen IS NULL OR s.last_seen <> (SELECT max(loaded_at) FROM raw_postings))"""

SCD2_INTEGRITY_CHECK = """WITH h AS (
  SELECT *, coalesce(valid_to, TIMESTAMP '9999-12-31') AS e,
         valid_to IS NULL OR valid_to > valid_from AS nonempty
  FROM posting_history),
flags AS (
  SELECT posting_id, 'several_open' AS issue FROM h GROUP BY posting_id HAVING count(*) FILTER (WHERE valid_to IS NULL) > 1
  UNION ALL
  SELECT a.posting_id, 'overlap' FROM h a JOIN h b ON a.posting_id = b.posting_id AND a.scd_id < b.scd_id
  WHERE a.nonempty AND b.nonempty AND a.valid_from < b.e AND b.valid_from < a.e
  UNION ALL
  SELECT posting_id, 'empty_interval' FROM h WHERE NOT nonempty
  UNION ALL
  SELECT posting_id, 'bad_scd_id' FROM h
  WHERE scd_id IS DISTINCT FROM md5(posting_id || '|' || strftime(valid_from, '%Y-%m-%d %H:%M:%S.%f')))
SELECT DISTINCT posting_id, issue FROM flags"""

DISTINCT_POSTINGS_PER_DAY = """SELECT CAST(loaded_at AS DATE) AS capture_date, count(*)::BIGINT AS captures,
       count(DISTINCT posting_id)::BIGINT AS postings_approx
FROM raw_postings GROUP BY 1"""


def _snapshot(source_table: str, t: str) -> str:
    """History after one snapshot at t of the latest capture per posting of `source_table`."""
    typed = TYPED_CTE.replace("FROM raw_postings)", f"FROM {source_table})")
    ts = f"TIMESTAMP '{t}'"
    return f"""WITH {typed},
{LATEST_CTE},
{STORED_HISTORY_CTE},
src AS (SELECT * FROM latest WHERE posting_id IS NOT NULL),
opn AS (SELECT * FROM hist WHERE valid_to IS NULL),
diff AS (
  SELECT o.scd_id, o.posting_id FROM opn o JOIN src s USING (posting_id)
  WHERE o.salary_min IS DISTINCT FROM s.salary_min OR o.salary_max IS DISTINCT FROM s.salary_max
     OR o.description IS DISTINCT FROM s.description),
chg AS (SELECT DISTINCT posting_id FROM diff),
stepped AS (
  SELECT {MODEL_COLS}, scd_id, updated_at, valid_from,
         CASE WHEN valid_to IS NULL AND scd_id IN (SELECT scd_id FROM diff) THEN {ts} ELSE valid_to END AS valid_to
  FROM hist
  UNION ALL
  SELECT {MODEL_COLS}, md5(posting_id || '|' || strftime({ts}, '%Y-%m-%d %H:%M:%S.%f')), {ts}, {ts}, NULL
  FROM src
  WHERE posting_id NOT IN (SELECT posting_id FROM opn) OR posting_id IN (SELECT posting_id FROM chg))"""


SCD2_SNAPSHOT_STEP = _snapshot("staged_postings", "2026-06-01 07:00:00") + "\nSELECT * FROM stepped"

NIGHTLY_TRANSFORM_RUN = (
    _snapshot("raw_postings", "2026-05-31 07:00:00")
    + f""",
cur AS (SELECT {CURRENT_COLS} FROM stepped WHERE valid_to IS NULL),
{ENRICHED_CTE}
SELECT * FROM enriched"""
)

METRICS_BY_CATEGORY_AND_WEEK = (
    _FACT
    + """SELECT category, CAST(date_trunc('week', created) AS DATE) AS metric_time__week,
       avg((salary_min + salary_max) / 2) AS avg_salary, count(posting_id)::BIGINT AS active_postings
FROM enriched GROUP BY 1, 2"""
)

COMPANY_SHARE_BY_RUN = """WITH c AS (SELECT loaded_at, company, count(*)::BIGINT AS captures FROM raw_postings GROUP BY ALL)
SELECT loaded_at, company, captures, captures / sum(captures) OVER (PARTITION BY loaded_at) AS share FROM c"""

UNTRACKED_CHANGES = f"""WITH {TYPED_CTE},
c AS (
  SELECT posting_id, count(DISTINCT coalesce(title, chr(0) || 'null'))::BIGINT AS title,
         count(DISTINCT coalesce(company, chr(0) || 'null'))::BIGINT AS company,
         count(DISTINCT coalesce(category, chr(0) || 'null'))::BIGINT AS category
  FROM typed WHERE posting_id IS NOT NULL GROUP BY posting_id)
SELECT posting_id, column_name, values_seen FROM (
  SELECT posting_id, 'title' AS column_name, title AS values_seen FROM c
  UNION ALL SELECT posting_id, 'company', company FROM c
  UNION ALL SELECT posting_id, 'category', category FROM c)
WHERE values_seen > 1"""

SALARY_BY_LOCATION = (
    _FACT
    + """SELECT location, count(*)::BIGINT AS postings, avg((salary_min + salary_max) / 2) AS avg_midpoint,
       stddev_samp((salary_min + salary_max) / 2) AS stddev_midpoint,
       min((salary_min + salary_max) / 2) AS min_midpoint, max((salary_min + salary_max) / 2) AS max_midpoint
FROM enriched GROUP BY location"""
)

LAST_SEEN_PER_RUN = """SELECT loaded_at, count(*)::BIGINT AS postings_last_seen FROM (
  SELECT posting_id, max(loaded_at) AS loaded_at FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY 1)
GROUP BY loaded_at"""

LISTING_DURATION_BY_CATEGORY = f"""WITH {TYPED_CTE},
{LATEST_CTE},
span AS (
  SELECT posting_id, epoch_us(max(loaded_at) - min(loaded_at)) AS micros,
         count(DISTINCT loaded_at) AS runs
  FROM raw_postings WHERE posting_id IS NOT NULL GROUP BY posting_id)
SELECT l.category, count(*)::BIGINT AS postings, avg(micros / 86400000000) AS avg_days_listed,
       max(micros / 86400000000) AS max_days_listed, avg(runs) AS avg_runs_seen
FROM latest l JOIN span s USING (posting_id)
GROUP BY l.category"""

# What the category mart showed after each run, for the categories that the run touched.
CATEGORY_MART_CHANGES_BY_RUN = f"""WITH {TYPED_CTE},
{REBUILT_HISTORY_CTE},
states AS (SELECT posting_id, valid_from, {{'a': company, 'b': category, 'c': salary_min, 'd': salary_max}} AS state FROM hist),
compared AS (
  SELECT *, lag(state) OVER (PARTITION BY posting_id ORDER BY valid_from) IS DISTINCT FROM state AS differs FROM states),
spans AS (
  SELECT state.a AS company, state.b AS category, state.c AS salary_min, state.d AS salary_max, valid_from,
         lead(valid_from) OVER (PARTITION BY posting_id ORDER BY valid_from) AS valid_to
  FROM compared WHERE differs),
paid AS (SELECT *, TRUE AS there FROM spans WHERE salary_min IS NOT NULL AND salary_max IS NOT NULL),
touched AS (
  SELECT category, valid_from AS loaded_at FROM paid
  UNION SELECT category, valid_to FROM paid WHERE valid_to IS NOT NULL)
SELECT t.loaded_at, t.category, count(there)::BIGINT AS posting_count, count(DISTINCT company)::BIGINT AS company_count,
       round(avg(round((salary_min + salary_max) / 2, 0)), 0) AS avg_salary, round(min(salary_min), 0) AS min_salary,
       round(max(salary_max), 0) AS max_salary, round(avg(salary_max - salary_min), 0) AS avg_range
FROM touched t LEFT JOIN paid p ON p.category IS NOT DISTINCT FROM t.category
 AND p.valid_from <= t.loaded_at AND (p.valid_to IS NULL OR t.loaded_at < p.valid_to)
GROUP BY t.loaded_at, t.category"""
