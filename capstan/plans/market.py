"""Reports on the job market over a data folder, each with SQL that states what it returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from capstan.operators import captures, market
from capstan.plans.models import current, latest, raw, typed
from capstan.plans.models_sql import CURRENT_CTE, LATEST_CTE, STORED_HISTORY_CTE, TYPED_CTE


def live_postings_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many postings were live at each run, and what they paid, per category."""
    return market.live_postings_by_run(typed(spark, data_dir))


def demand_and_pay_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word of the current ads, with its postings and average salary."""
    return market.demand_and_pay_by_word(current(spark, data_dir))


def reposted_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ads taken down and posted again under a new id."""
    return market.reposted_ads(latest(spark, data_dir), captures.posting_lifecycle(raw(spark, data_dir)))


def salary_outliers_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captures whose salary bounds sit far outside what their company usually pays."""
    return market.salary_outliers_by_company(typed(spark, data_dir), latest(spark, data_dir))


LIVE_POSTINGS_BY_RUN = f"""WITH {TYPED_CTE}, runs AS (SELECT DISTINCT loaded_at AS run FROM typed),
life AS (SELECT posting_id, min(loaded_at) AS a, max(loaded_at) AS b FROM typed WHERE posting_id IS NOT NULL GROUP BY 1),
picked AS (SELECT *, row_number() OVER (PARTITION BY posting_id, loaded_at ORDER BY title ASC NULLS LAST, company ASC NULLS LAST,
  location ASC NULLS LAST, salary_max ASC NULLS LAST, salary_min ASC NULLS LAST, description ASC NULLS LAST, created ASC NULLS LAST,
  category ASC NULLS LAST, redirect_url ASC NULLS LAST) AS k FROM typed),
live AS (SELECT run, posting_id, (SELECT max(loaded_at) FROM typed t WHERE t.posting_id = life.posting_id AND t.loaded_at <= run) AS at
  FROM runs JOIN life ON run BETWEEN a AND b)
SELECT run AS loaded_at, category, count(*)::BIGINT AS live_postings, avg((salary_min + salary_max) / 2) AS avg_salary
FROM live JOIN picked ON picked.posting_id = live.posting_id AND picked.loaded_at = live.at AND k = 1 GROUP BY ALL"""

DEMAND_AND_PAY_BY_WORD = f"""WITH {STORED_HISTORY_CTE}, {CURRENT_CTE},
words AS (SELECT unnest(list_distinct(list_transform(regexp_extract_all(description, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+'), lambda w: lower(w)))) AS word,
  (salary_min + salary_max) / 2 AS mid FROM cur)
SELECT word, count(*)::BIGINT AS postings, avg(mid) AS avg_salary FROM words GROUP BY word"""

REPOSTED_ADS = f"""WITH {TYPED_CTE}, {LATEST_CTE},
life AS (SELECT posting_id, min(loaded_at) AS a, max(loaded_at) AS b FROM raw_postings GROUP BY 1),
jobs AS (SELECT posting_id, a, b, lower(regexp_replace(title, '^\\s+|\\s+$', '', 'g')) AS t, lower(regexp_replace(company, '^\\s+|\\s+$', '', 'g')) AS c,
  lower(regexp_replace(location, '^\\s+|\\s+$', '', 'g')) AS l FROM latest JOIN life USING (posting_id))
SELECT x.posting_id, x.a AS first_seen, y.posting_id AS reposted_from, y.b AS previous_last_seen
FROM jobs x JOIN jobs y ON x.t = y.t AND x.c = y.c AND x.l = y.l AND x.a > y.b WHERE x.t <> '' AND x.c <> '' AND x.l <> ''
QUALIFY row_number() OVER (PARTITION BY x.posting_id ORDER BY y.b DESC, y.posting_id) = 1"""

SALARY_OUTLIERS_BY_COMPANY = f"""WITH {TYPED_CTE}, {LATEST_CTE},
usual AS (SELECT company, median(v) AS usual_salary FROM (SELECT company, unnest([salary_min, salary_max]) AS v FROM latest)
  WHERE company IS NOT NULL GROUP BY 1 HAVING usual_salary IS NOT NULL)
SELECT posting_id, loaded_at, company, salary_min, salary_max, usual_salary FROM typed JOIN usual USING (company)
WHERE salary_min < usual_salary / 3 OR salary_min > usual_salary * 3 OR salary_max < usual_salary / 3 OR salary_max > usual_salary * 3"""
