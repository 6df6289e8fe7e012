"""Materialized models read back through their names exactly as the models compute them."""

from __future__ import annotations

from conftest import duck, same_bag

from capstan.plans import models_sql as msql
from capstan.plans.materialize import ALWAYS_TABLES, build_models, materialize, published_model_catalog
from capstan.sources.tables import TableStore, read_input, workspace


def test_every_model_reads_back_whole_through_its_name(spark, sf0001):
    models = build_models(
        spark, read_input(spark, sf0001, "raw_postings"), read_input(spark, sf0001, "posting_history")
    )
    store = TableStore(spark, workspace(spark, "tests-materialize"))
    listing = {r.model: r for r in materialize(spark, models, store, {"fct_postings": "table"}).collect()}
    assert set(listing) == set(models)
    for name, df in models.items():
        row = listing[name]
        expected_kind = "table" if name in ALWAYS_TABLES or name == "fct_postings" else "view"
        assert row.kind == expected_kind
        same_bag(spark.table(row.view_name).collect(), df.collect())
    assert store.current_version("marts/fct_postings") is not None


def test_catalog_counts_what_the_models_hold(spark, sf0001):
    """Published twice in one folder, the models are listed once, with the counts that SQL gives."""
    root = workspace(spark, "tests-catalog")
    first = published_model_catalog(spark, sf0001, root).collect()
    rows = published_model_catalog(spark, sf0001, root).collect()
    same_bag(rows, first)
    models = {
        "raw_postings": "SELECT * FROM raw_postings",
        "posting_history": "SELECT * FROM posting_history",
        "typed_captures": msql.TYPED_CAPTURES,
        "latest_capture_per_posting": msql.LATEST_CAPTURE_PER_POSTING,
        "current_postings": msql.CURRENT_POSTINGS,
        "enriched_postings": msql.ENRICHED_POSTINGS,
        "fct_postings": msql.ENRICHED_POSTINGS,
        "dim_companies": msql.DIM_COMPANIES,
        "dim_categories": msql.DIM_CATEGORIES,
        "agg_postings_by_category": msql.AGG_POSTINGS_BY_CATEGORY,
        "time_spine": "SELECT DATE '2020-01-01' + i::int AS date_day FROM range(3653) t(i)",
    }
    assert {r.model for r in rows} == set(models)
    for name, sql in models.items():
        mine = sorted((r for r in rows if r.model == name), key=lambda r: r.position)
        whole = duck(sf0001, sql)
        nulls = [sum(value is None for value in column) for column in zip(*whole, strict=True)]
        assert [(r.row_count, r.null_count) for r in mine] == [(len(whole), n) for n in nulls], name
