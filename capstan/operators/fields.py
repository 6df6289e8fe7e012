"""What the search API really sends: every field of its postings, by run, type and frequency."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.sources.pages import PAGE_KEY, is_good_page

_TYPES = {str: "string", bool: "boolean", float: "number", dict: "object", list: "array", type(None): "null"}


def _fields(document: dict, above: str = "") -> Iterator[tuple[str, str]]:
    """Each field of a posting document, nested ones included, with its JSON type."""
    for name, value in document.items():
        name = name.encode("utf-8", "replace").decode()
        yield above + name, _TYPES[type(value)]
        if isinstance(value, dict):
            yield from _fields(value, f"{above}{name}.")


def posting_fields(landed: DataFrame) -> DataFrame:
    """Per run, field and JSON type: the postings with such a field, and all postings of the run.

    Pages that failed are left out, and every other page counts once, read by the walk or not. A
    page is folded to one row per field and type where it is read, so little is shuffled.
    """

    @F.arrow_udf("struct<documents:long,fields:array<struct<field:string,json_type:string,postings:long>>>")
    def count(bodies: pa.Array) -> pa.Array:
        found = []
        for body in bodies:
            results = json.loads(body.as_py(), parse_int=float).get("results") 
            documents = [x for x in results if isinstance(x, dict)] if isinstance(results, list) else []
            seen = Counter(pair for document in documents for pair in set(_fields(document)))
            found.append((len(documents), [{"field": f, "json_type": t, "postings": n} for (f, t), n in seen.items()]))
        return pa.array([{"documents": n, "fields": fields} for n, fields in found], count_type)

    field = pa.struct([("field", pa.string()), ("json_type", pa.string()), ("postings", pa.int64())])
    count_type = pa.struct([("documents", pa.int64()), ("fields", pa.list_(field))])
    pages = landed.where(is_good_page()).select(*PAGE_KEY, count("body").alias("_found")).dropDuplicates(PAGE_KEY)
    totals = pages.groupBy("loaded_at").agg(F.sum("_found.documents").alias("run_postings"))
    fields = pages.select("loaded_at", F.inline("_found.fields")).groupBy("loaded_at", "field", "json_type").agg(F.sum("postings").alias("postings"))
    return fields.join(totals, "loaded_at").select("loaded_at", "field", "json_type", "postings", "run_postings")
