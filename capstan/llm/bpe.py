"""Byte-level BPE: texts to token ids and back, by a local rank file.

The rank file is small and of fixed size, so the driver reads it once and ships its bytes
with the tasks; executors need no copy of it. Texts are encoded by the tiktoken library,
one text at a time. A long text is first cut at places where the split pattern always ends
a match, so its pieces give the same ids as the whole text while memory stays bounded by a
piece.
"""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What the rank files were made with: each match is merged on its own.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No match of the split pattern goes on across these places: white space only begins a match,
#: and a run of letters or digits ends at any sign.
SAFE_BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])|(?<=[^\W_])(?=[^\w\s])")

PIECE_CHARS = 200_000

#: White space, as the split pattern's library reads it, in runs too long for that library.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{5000,}")


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str | None = None) -> bytes:
    with open(path or default_ranks(), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def safe_pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut `text` after at least `size` characters wherever a match surely ends."""
    start = 0
    while len(text) - start > size and (cut := SAFE_BOUNDARY.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def text_ids(tokenizer: tiktoken.Encoding, text: str) -> Iterator[list[int]]:
    """The ids of `text`, piece by piece.

    A very long run of white space is one match of the split pattern, but for its last
    character when text follows; it is merged directly, as matching it would exhaust the stack.
    """
    start = 0
    for run in LONG_SPACE.finditer(text) if len(text) >= 5000 else ():
        yield from map(tokenizer.encode_ordinary, safe_pieces(text[start : run.start()]))
        start = run.end() - (run.end() < len(text))
        yield tokenizer._encode_single_piece(text[run.start() : start])
    yield from map(tokenizer.encode_ordinary, safe_pieces(text[start:]))


def encode(df: DataFrame, text: str = "text", ids: str = "token_ids", ranks: str | None = None) -> DataFrame:
    """Add `ids`, the token ids of each whole text; `ranks` is the path of the rank file.

    A NULL or empty text gives an empty list. The strings of special tokens are ordinary text.
    A column that already has the name `ids` is replaced; all others stay.
    """
    rank_file = read_ranks(ranks)

    @F.arrow_udf("array<int>")
    def token_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = encoding(rank_file)
        for texts in batches:
            ends, values = array("i", [0]), array("i")
            for value in texts:
                for found in text_ids(tokenizer, value.as_py() or ""):
                    values.extend(found)
                ends.append(len(values))
            yield pa.ListArray.from_arrays(np.frombuffer(ends, np.int32), np.frombuffer(values, np.int32))

    return df.withColumn(ids, token_ids(F.col(text)))


def decode(df: DataFrame, ids: str = "token_ids", decoded: str = "decoded", ranks: str | None = None) -> DataFrame:
    """Add `decoded`, the raw bytes that each list of ids stands for.

    They are bytes, not text: a list cut within a character has no valid text. A NULL list
    gives NULL. A column that already has the name `decoded` is replaced; all others stay.
    """
    rank_file = read_ranks(ranks)

    @F.arrow_udf("binary")
    def token_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = encoding(rank_file)
        for lists in batches:
            found = lists.to_numpy(zero_copy_only=False)
            yield pa.array([None if x is None else tokenizer.decode_bytes(x.tolist()) for x in found], pa.binary())

    return df.withColumn(decoded, token_bytes(F.col(ids)))
