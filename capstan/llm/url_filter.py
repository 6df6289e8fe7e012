"""URL filtering by rules and, where no rule fits, by a ratio of character language models.

Rules decide URLs by host and path. Their decisions are also the training data: one smoothed
variable-order Markov model is counted over accepted URLs, one over rejected ones. A URL's
score is the mean log-ratio of its characters under the two, query included; the cut is
calibrated on the URLs that rules decided. Everything is DataFrame functions.

Characters are folded to a small alphabet, which bounds the model at `len(ALPHABET) ** 4`
rows, whatever the number of URLs, so it may be broadcast. URLs that fold to the same text are
scored once and counted as often as they occur. Long URLs are cut into overlapping pieces, so
that the work grows with their length and not with its square.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from capstan.llm.tables import stored

#: Context characters that the longest grams have before their last one.
ORDER = 3

#: What the folded text of a URL is made of: digits are 0, all else that is not listed is ~.
ALPHABET = string.ascii_lowercase + "0./_-~^$"

#: Characters whose grams are taken from one piece of a URL.
PIECE = 256

#: Weight of the shorter context's estimate, as a number of occurrences.
SMOOTHING = 2.0

#: The cut lies midway between the scores that this share of accepted URLs stay below and of
#: rejected URLs stay above.
TAIL = 0.01

#: Decimals of the scores that the cut is worked out from, which bounds how many differ.
DECIMALS = 4


def url_parts(url: Column) -> tuple[Column, Column, Column]:
    """Host (A-Z lower-cased), path, and query with its `?`; all empty for NULL and for text without `://`."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substr(url, start + 3)).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^[^?#]*", 0)
    query = F.regexp_extract(rest, r"^[^?#]*(\?[^#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path, query


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> tuple[Column, Column]:
    """The longest fitting rule of (verdict, host, path) as text, and its verdict; NULL if none fits.

    A rule fits its host and all subdomains where the URL's path starts with the rule's. The
    list becomes one expression, so it should be short.
    """
    longest_first = sorted(rules, key=lambda rule: (-len(rule[1] + rule[2]), rule))
    rule = verdict = F.lit(None).cast("string")
    for decision, on, under in reversed(longest_first):
        fits = ((host == on) | host.endswith("." + on)) & path.startswith(under)
        rule, verdict = F.when(fits, on + under).otherwise(rule), F.when(fits, decision).otherwise(verdict)
    return rule, verdict


def _folded(*parts: Column) -> Column:
    text = F.regexp_replace(F.lower(F.concat(*parts)), "[0-9]", "0")
    return F.concat(F.lit("^" * ORDER), F.regexp_replace(text, "[^a-z0./_-]", "~"), F.lit("$"))


def _gram(size: int) -> Column:
    return F.substr("_piece", F.col("_end") - (size - 1), F.lit(size))


def _characters(shapes: DataFrame, *keep: str) -> DataFrame:
    """A row for each character to predict: where it ends a gram (`_end`) in a piece of `shape` (`_piece`).

    Every piece starts with the context of its first character.
    """
    cut = F.regexp_extract_all("shape", F.lit(f"(?=(.{{{ORDER + 1},{ORDER + PIECE}}})).{{1,{PIECE}}}"), F.lit(1))
    return shapes.select(*keep, F.explode(cut).alias("_piece")).select("*", F.explode(F.sequence(F.lit(ORDER + 1), F.length("_piece"))).alias("_end"))


def train(decided: DataFrame) -> DataFrame:
    """`gram`, `ratio` from `shape` and how many URLs of it were `accepted` and `rejected`: how much
    likelier the gram's last character is after the others in accepted URLs than in rejected
    ones, as a logarithm.

    Each order is smoothed by the next shorter one.
    """
    grams = F.explode(F.array(*(_gram(size) for size in range(1, ORDER + 2))))
    seen = _characters(decided, "accepted", "rejected").select("accepted", "rejected", grams.alias("gram"))
    counts = stored(seen.groupBy("gram").agg(F.sum("accepted").alias("good"), F.sum("rejected").alias("bad")), "url-grams")
    levels, shorter = [], None
    for size in range(1, ORDER + 2):
        level = counts.where(F.length("gram") == size).withColumn("context", F.substring("gram", 1, size - 1))
        totals = level.groupBy("context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        level = level.join(totals, "context")
        if shorter is None:
            level = level.withColumns({"less_good": F.lit(1 / len(ALPHABET)), "less_bad": F.lit(1 / len(ALPHABET))})
        else:
            less = shorter.select(F.col("gram").alias("ending"), F.col("p_good").alias("less_good"), F.col("p_bad").alias("less_bad"))
            level = level.withColumn("ending", F.substring("gram", 2, size - 1)).join(less, "ending")
        shorter = level.select(
            "gram",
            ((F.col("good") + SMOOTHING * F.col("less_good")) / (F.col("all_good") + SMOOTHING)).alias("p_good"),
            ((F.col("bad") + SMOOTHING * F.col("less_bad")) / (F.col("all_bad") + SMOOTHING)).alias("p_bad"),
        )
        levels.append(shorter)
    model = levels[0]
    for level in levels[1:]:
        model = model.unionByName(level)
    return stored(model.select("gram", F.log(F.col("p_good") / F.col("p_bad")).alias("ratio")), "url-model")


def score(shapes: DataFrame, model: DataFrame) -> DataFrame:
    """`id`, `score` of each `shape`: the mean over its characters of the longest known gram's ratio."""
    ends = _characters(shapes, "id")
    found = F.lit(0.0)
    for size in range(1, ORDER + 2):
        known = model.where(F.length("gram") == size).select(F.col("gram").alias(f"_gram{size}"), F.col("ratio").alias(f"_ratio{size}"))
        ends = ends.withColumn(f"_gram{size}", _gram(size)).join(F.broadcast(known), f"_gram{size}", "left")
        found = F.coalesce(F.col(f"_ratio{size}"), found)
    return ends.groupBy("id").agg(F.avg(found).alias("score"))


def judge(df: DataFrame, rules: Sequence[tuple[str, str, str]], url: str = "url") -> DataFrame:
    """Add `host`, `path`, `rule` (NULL where none fits), `score` and `verdict` (allow or block).

    Without accepted or without rejected URLs to learn from, all URLs that no rule fits are
    allowed. NULL URLs and those without a host are judged as empty text. Columns that already
    have these names are replaced.
    """
    host, path, query = url_parts(F.col(url))
    parts = df.withColumns({"host": host, "path": path, "_query": query})
    rule, ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    parts = parts.withColumns({"rule": rule, "verdict": ruled, "_shape": _folded(F.col("host"), F.col("path"), F.col("_query"))}).drop("_query")
    shapes = parts.groupBy(F.col("_shape").alias("shape")).agg(
        F.count_if(F.col("verdict") == "allow").alias("accepted"), F.count_if(F.col("verdict") == "block").alias("rejected")
    )
    # Numbered as they are written, so that characters need not carry the whole text.
    shapes = stored(shapes.withColumn("id", F.monotonically_increasing_id()), "url-shapes")
    scored = stored(shapes.join(score(shapes, train(shapes.where("accepted + rejected > 0"))), "id"), "url-scores")
    levels = scored.groupBy(F.round("score", DECIMALS).alias("score")).agg(F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"))
    tails = levels.agg(
        F.percentile("score", TAIL, F.col("accepted")).alias("accepted"), F.percentile("score", 1 - TAIL, F.col("rejected")).alias("rejected")
    ).first()
    cut = float("-inf") if None in tuple(tails) else (tails["accepted"] + tails["rejected"]) / 2
    judged = parts.drop("score").join(scored.select(F.col("shape").alias("_shape"), "score"), "_shape", "left").drop("_shape")
    return judged.withColumn("verdict", F.coalesce("verdict", F.when(F.col("score") >= cut, "allow").otherwise("block")))
