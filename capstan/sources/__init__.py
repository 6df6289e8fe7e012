"""Reading inputs, landed API pages, and the Parquet table store that jobs write to."""

from capstan.sources.pages import decode_pages, flatten_postings, page_walk, walk_pages
from capstan.sources.tables import TableStore, read_input, workspace

__all__ = ["TableStore", "decode_pages", "flatten_postings", "page_walk", "read_input", "walk_pages", "workspace"]
