"""Reference SQL for the load jobs, written for DuckDB over the input tables as views.

The page walk here is written as the loader performs it, one page after another with a
recursive CTE, so it checks the set-based walk of the Spark jobs independently.
"""

from __future__ import annotations

from capstan.plans.models_sql import RAW_COLS

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"

DECODED_CTE = f"""pg AS (SELECT DISTINCT ON (loaded_at, term, page) * FROM landed_pages),
valid AS (SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS ok_body FROM pg),
checked AS (
  SELECT *, (status <> 'ok' OR ok_body IS NULL OR coalesce(json_type(ok_body), '') <> 'OBJECT') AS failed FROM valid),
dec AS (SELECT * EXCLUDE (ok_body), CASE WHEN NOT failed THEN ok_body END AS jb FROM checked),
decoded AS (
  SELECT loaded_at, term, page, status, failed,
         CASE WHEN NOT failed THEN
           CASE WHEN json_type(jb, '$.pagecount') IN {_NUMBER_TYPES}
                THEN CAST(json_extract_string(jb, '$.pagecount') AS BIGINT) ELSE 1 END END AS pagecount,
         CASE WHEN NOT failed THEN
           CASE WHEN json_type(jb, '$.results') = 'ARRAY'
                THEN CAST(json_array_length(jb, '$.results') AS INTEGER) ELSE 0 END END AS n_results
  FROM dec)"""

WALK_CTE = """walk AS (
  SELECT loaded_at, term, page, pagecount, n_results FROM decoded WHERE page = 1 AND NOT failed
  UNION ALL
  SELECT d.loaded_at, d.term, d.page, d.pagecount, d.n_results
  FROM walk w JOIN decoded d ON d.loaded_at = w.loaded_at AND d.term = w.term AND d.page = w.page + 1
  WHERE w.page < w.pagecount AND NOT d.failed)"""

FLAT_CTE = f"""docs AS (
  SELECT p.loaded_at, p.term, p.page, unnest(CAST(json_extract(p.jb, '$.results') AS JSON[])) AS j
  FROM dec p JOIN walk USING (loaded_at, term, page)
  WHERE json_type(p.jb, '$.results') = 'ARRAY'),
flat AS (
  SELECT j->>'id' AS posting_id, j->>'title' AS title, j->'company'->>'display_name' AS company,
         j->'location'->>'display_name' AS location,
         CASE WHEN json_type(j->'salary_min') IN {_NUMBER_TYPES} THEN CAST(j->>'salary_min' AS DOUBLE) END AS salary_min,
         CASE WHEN json_type(j->'salary_max') IN {_NUMBER_TYPES} THEN CAST(j->>'salary_max' AS DOUBLE) END AS salary_max,
         j->>'description' AS description, j->>'created' AS created, j->'category'->>'label' AS category,
         j->>'redirect_url' AS redirect_url, loaded_at, term, page
  FROM docs)"""

_PAGES = f"WITH RECURSIVE {DECODED_CTE},\n{WALK_CTE}"

DECODE_PAGES = f"WITH {DECODED_CTE}\nSELECT * FROM decoded"

WALK_PAGES = _PAGES + "\nSELECT * FROM walk"

FLATTEN_POSTINGS = _PAGES + f",\n{FLAT_CTE}\nSELECT * FROM flat"

LOAD_AUDIT = (
    _PAGES
    + """
SELECT d.loaded_at, d.term, count(*)::BIGINT AS pages_landed, count(*) FILTER (WHERE d.failed)::BIGINT AS pages_failed,
       count(w.page)::BIGINT AS pages_read, coalesce(sum(w.n_results), 0)::BIGINT AS postings
FROM decoded d LEFT JOIN walk w USING (loaded_at, term, page)
GROUP BY d.loaded_at, d.term"""
)

FAILED_PAGES_QUARANTINE = (
    _PAGES
    + """,
last_read AS (SELECT loaded_at, term, max(page) AS last_page FROM walk GROUP BY ALL),
stops AS (
  SELECT t.loaded_at, t.term,
         CASE WHEN w.page IS NOT NULL AND w.page >= w.pagecount THEN 'after_last_page'
              WHEN nxt.page IS NULL THEN 'after_gap'
              ELSE 'after_failure' END AS why
  FROM (SELECT DISTINCT loaded_at, term FROM decoded) t
  LEFT JOIN last_read l USING (loaded_at, term)
  LEFT JOIN walk w ON w.loaded_at = t.loaded_at AND w.term = t.term AND w.page = l.last_page
  LEFT JOIN decoded nxt ON nxt.loaded_at = t.loaded_at AND nxt.term = t.term
                       AND nxt.page = coalesce(l.last_page, 0) + 1)
SELECT d.loaded_at, d.term, d.page, d.status,
       CASE WHEN d.failed THEN CASE WHEN d.status = 'ok' THEN 'invalid_json' ELSE d.status END ELSE s.why END AS reason,
       p.body
FROM decoded d JOIN pg p USING (loaded_at, term, page) JOIN stops s USING (loaded_at, term)
WHERE NOT EXISTS (SELECT 1 FROM walk w WHERE w.loaded_at = d.loaded_at AND w.term = d.term AND w.page = d.page)"""
)

TERM_OVERLAP = (
    _PAGES
    + f",\n{FLAT_CTE}\n"
    + """SELECT loaded_at, posting_id, count(DISTINCT term)::BIGINT AS term_count, count(*)::BIGINT AS copies
FROM flat WHERE posting_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT term) >= 2"""
)

INGEST_PAGES_APPEND = _PAGES + f",\n{FLAT_CTE}\nSELECT {RAW_COLS} FROM flat"

INGEST_PAGES_INSERT_NEW = (
    _PAGES
    + f""",
{FLAT_CTE},
fresh AS (
  SELECT {RAW_COLS} FROM flat f
  WHERE posting_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_postings r WHERE r.posting_id = f.posting_id))
SELECT * FROM fresh
WHERE posting_id IS NULL OR loaded_at = (SELECT min(loaded_at) FROM fresh x WHERE x.posting_id = fresh.posting_id)"""
)

STAGE_BATCH = (
    _PAGES
    + f""",
{FLAT_CTE}
SELECT {RAW_COLS} FROM staged_postings
UNION ALL
SELECT {RAW_COLS} FROM flat WHERE loaded_at = (SELECT max(loaded_at) FROM landed_pages)"""
)

ENSURE_RAW_TABLES = f"SELECT {RAW_COLS} FROM raw_postings"

MERGE_STAGED_INSERT_NEW = f"""SELECT {RAW_COLS} FROM staged_postings s
WHERE posting_id IS NULL OR NOT EXISTS (SELECT 1 FROM raw_postings r WHERE r.posting_id = s.posting_id)"""

MERGE_STAGED_APPEND = f"""SELECT {RAW_COLS} FROM raw_postings
UNION ALL SELECT {RAW_COLS} FROM staged_postings"""
