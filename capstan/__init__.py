"""capstan: Spark jobs that load, model and report on repeatedly captured job postings.

The package turns landed search-API pages into a capture log, keeps the latest capture
of every posting, tracks tracked-column changes as type 2 history, and builds the fact
table, dimensions, category mart, metrics and data-quality reports on top of it.
Every job is a plain DataFrame transformation, so Catalyst plans it end to end.
"""

__all__ = ["functions", "operators", "plans", "schemas", "session", "sources", "streaming"]
