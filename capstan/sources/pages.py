"""Landed search-API pages: decode each body, replay the loader's page walk, flatten postings.

The loader requests pages 1, 2, ... of every search term in a run and stops before a page
that fails (timeout, HTTP error, invalid JSON), and after a page whose number reaches the
page count the API reports. The walk here replays that decision for every (run, term) at
once with aggregates over small per-page facts (a few numbers each). Only the bodies of the
pages it chose are looked at again, found by their full page key, which has no hot values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan.functions import ntz_literal
from capstan.schemas import PAGE_BODY_SCHEMA, POSTING_DOCUMENT_SCHEMA, RAW_COLUMNS

PAGE_KEY = ["loaded_at", "term", "page"]
RUN_TERM = ["loaded_at", "term"]

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("term", T.StringType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

#: Only standard JSON counts, and its texts may be of any length.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}

#: The largest page count kept: beyond it a number no longer fits, and no page comes near it anyway.
MOST_PAGES = float(2**62)


def _listed() -> tuple[Column, Column]:
    """The body as a list with a mark of its own behind it, parsed, and that mark."""
    mark = F.concat(F.lit("end of page "), F.xxhash64("body").cast("string"))
    return F.from_json(F.concat(F.lit("["), "body", F.lit(',"'), mark, F.lit('"]')), "array<string>", STRICT), mark


def is_good_page() -> Column:
    """Whether a landed page arrived and its body is one JSON object and nothing else.

    To tell, the body is put in a list before a mark of its own: that list must have exactly two
    elements, the last being the mark. So an object cut short, or text after it, never passes.
    """
    listed, mark = _listed()
    whole = F.col("body").rlike(r"^\s*\{") & (F.size(listed) == 2) & (F.get(listed, F.lit(1)) == mark)
    return F.coalesce((F.col("status") == "ok") & whole, F.lit(False))


def parse_bodies(landed: DataFrame) -> DataFrame:
    """Each landed page with its facts and the texts of its `results`; works on streams too.

    Elements of `results` stay text: a mistyped posting fails neither its page nor the postings
    beside it. A failed page has no page count and no results; a page count that is missing or
    no number is 1.
    """
    parsed = landed.withColumn("failed", ~is_good_page())
    doc = F.when(~F.col("failed"), F.from_json(F.get(_listed()[0], F.lit(0)), PAGE_BODY_SCHEMA, STRICT))
    pagecount = F.greatest(F.least(F.coalesce("doc.pagecount", F.lit(1.0)), F.lit(MOST_PAGES)), F.lit(-MOST_PAGES))
    return parsed.withColumn("doc", doc).select(
        *PAGE_KEY,
        "status",
        "failed",
        F.when(~F.col("failed"), pagecount.cast("bigint")).alias("pagecount"),
        F.when(~F.col("failed"), F.coalesce(F.size("doc.results"), F.lit(0))).alias("n_results"),
        F.col("doc.results").alias("results"),
    )


def page_facts(parsed: DataFrame) -> DataFrame:
    """One row per page with the small facts that the walk needs.

    A page delivered twice lands as identical rows, which fold once only their facts are left.
    """
    return parsed.select(*PAGE_KEY, "status", "failed", "pagecount", "n_results").distinct()


def decode_pages(landed: DataFrame) -> DataFrame:
    """Per distinct page: failed flag, reported page count (1 if absent) and number of results."""
    return page_facts(parse_bodies(landed))


def page_walk(decoded: DataFrame) -> DataFrame:
    """Replay the page walk on decoded pages; adds `kept` and, for pages not read, `reason`.

    The loader reads pages 1, 2, ... and stops before the first missing page number
    ('after_gap') or failed page ('after_failure'), and after the first page whose number
    reaches its page count ('after_last_page'). So per (run, term) three numbers decide
    everything: the first missing page, the first failed page and the first last page. A
    page is read when it lies before all three (on or before the last page); a page not
    read reports its own failure, or else the earliest of the three events.

    The three numbers are plain aggregates and the missing numbers come from an anti-join
    on the full page key, so no step gathers one (run, term) into a single task: a search
    term holding a third of all pages is folded map-side like any other.
    """
    page = F.col("page")
    facts = decoded.where(page >= 1)  # the loader asks for no other numbers
    landed = facts.select(*PAGE_KEY)
    # The first missing number is 1 or follows a landed page: test those candidates.
    firsts = landed.select(*RUN_TERM).distinct().withColumn("page", F.lit(1))
    followers = landed.select(*RUN_TERM, (page + 1).alias("page"))
    missing = firsts.unionByName(followers).join(landed, PAGE_KEY, "left_anti")
    gaps = missing.groupBy(*RUN_TERM).agg(F.min("page").alias("_gap"))
    events = facts.groupBy(*RUN_TERM).agg(
        F.min(F.when(F.col("failed"), page)).alias("_fail"),
        F.min(F.when(~F.col("failed") & (page >= F.col("pagecount")), page)).alias("_last"),
    )
    bounds = events.join(gaps, RUN_TERM, "left")

    def event(at: str, why: str) -> Column:
        return F.when(F.col(at).isNotNull(), F.struct(F.col(at).alias("at"), F.lit(why).alias("why")))

    first_stop = F.least(
        event("_gap", "after_gap"), event("_fail", "after_failure"), event("_last", "after_last_page")
    )
    kept = (
        ~F.col("failed")
        & (page >= 1)
        & (page < F.col("_gap"))
        & (F.col("_fail").isNull() | (page < F.col("_fail")))
        & (F.col("_last").isNull() | (page <= F.col("_last")))
    )
    own = (
        F.when(F.col("status") == "timeout", F.lit("timeout"))
        .when(F.col("status") == "http_error", F.lit("http_error"))
        .when(F.col("status") == "ok", F.lit("invalid_json"))
        .otherwise(F.col("status"))
    )
    first_stop = F.when(page < 1, F.struct(page.alias("at"), F.lit("before_first_page").alias("why"))).otherwise(first_stop)
    kept = F.coalesce(kept, F.lit(False))
    walked = decoded.join(bounds, RUN_TERM, "left")
    return walked.select(
        *decoded.columns,
        kept.alias("kept"),
        F.when(~kept, F.when(F.col("failed"), own).otherwise(first_stop["why"])).alias("reason"),
    )


def walk_pages(decoded: DataFrame) -> DataFrame:
    """The pages the loader would have read, with their page count and number of results."""
    return page_walk(decoded).where("kept").select(*PAGE_KEY, "pagecount", "n_results")


def _few(keys: DataFrame) -> DataFrame:
    """Have a join look up these page keys by hash, so that page bodies need no sorting."""
    return keys.hint("shuffle_hash")


def quarantined_pages(landed: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """Every distinct landed page the walk did not read, with the reason and the landed body.

    `facts` are those of `landed`, if they are at hand.
    """
    walk = page_walk(decode_pages(landed) if facts is None else facts).where(~F.col("kept")).select(*PAGE_KEY, "reason")
    bodies = landed.select(*PAGE_KEY, "status", "body").join(_few(walk), PAGE_KEY)
    return bodies.select(*PAGE_KEY, "status", "reason", "body").distinct()


def flatten_postings(landed: DataFrame) -> DataFrame:
    """The flat captures of landed pages, for input that is cheap to read several times."""
    return flatten_parsed(parse_bodies(landed))


def flatten_parsed(parsed: DataFrame, walked: DataFrame | None = None) -> DataFrame:
    """One flat capture row per element of `results` on a page the walk read; `walked` is that walk, if at hand.

    Nested display names and the category label are lifted; other keys are dropped. An
    absent key or JSON null at either level gives NULL, as does a quoted salary. Elements that
    are no objects give rows of NULLs. Pages delivered twice fold after flattening, by the
    place of each posting on its page.
    """
    walked = page_walk(page_facts(parsed)) if walked is None else walked
    read = walked.where("kept").select(*PAGE_KEY)
    kept = parsed.where(~F.col("failed")).select(*PAGE_KEY, "results").join(_few(read), PAGE_KEY, "left_semi")
    texts = kept.select(*PAGE_KEY, F.posexplode("results").alias("_place", "_text"))
    posting = F.from_json("_text", POSTING_DOCUMENT_SCHEMA, STRICT)
    docs = texts.select(*PAGE_KEY, "_place", posting.alias("d")).distinct()
    d = F.col("d")
    return docs.select(
        d["id"].alias("posting_id"),
        d["title"].alias("title"),
        d["company"]["display_name"].alias("company"),
        d["location"]["display_name"].alias("location"),
        d["salary_min"].alias("salary_min"),
        d["salary_max"].alias("salary_max"),
        d["description"].alias("description"),
        d["created"].alias("created"),
        d["category"]["label"].alias("category"),
        d["redirect_url"].alias("redirect_url"),
        "loaded_at",
        "term",
        "page",
    )


def stamp_batch(docs: DataFrame, loaded_at) -> DataFrame:
    """Give every capture of one fetch the run's time, taken once before fetching."""
    return docs.withColumn("loaded_at", ntz_literal(loaded_at))


def union_terms(*batches: DataFrame) -> DataFrame:
    """Bag union of the captures of several search terms or pages; a posting found twice stays twice."""
    out = batches[0]
    for b in batches[1:]:
        out = out.unionByName(b)
    return out


def raw_rows(flat: DataFrame) -> DataFrame:
    """Flattened captures in the 11 raw columns, as the raw table stores them."""
    return flat.select(*RAW_COLUMNS)
