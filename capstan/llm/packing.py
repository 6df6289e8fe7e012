"""Packing documents into windows of tokens, nearly without padding.

Long documents fill windows of their own; what remains of each document, its rest, is shorter
than a window. Few kinds of rests exist once their lengths are rounded up to steps, so a small
histogram describes them all. Every way to fill a window with few different lengths is a
combination, and non-negative least squares finds how often to repeat each so that together
they use up the histogram. The numbers are rounded down, and each rest finds its window and
place from its position among the rests of its length.

Rounding lengths up leaves small gaps, and rounding down leaves some rests over. These fill
those gaps, and then further windows, one after the other, cut wherever a window ends. So only
the last window is padded.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan.llm import bpe
from capstan.llm.places import numbered, running_total
from capstan.llm.tables import stored

WINDOW = 2048

#: Lengths are rounded up to this many steps a window before they are combined.
STEPS = 128

#: Stretch of the rests and of the room for them in which one task cuts them to fit.
CELL = 1 << 16


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def tokenized(df: DataFrame, text: str, window: int, end: int, ranks: str | None) -> DataFrame:
    """Add `cut`: a document's number of tokens, the checksums of its full windows, and the ids and checksum of its rest."""
    rank_file = bpe.read_ranks(ranks or default_ranks())

    @F.arrow_udf("struct<doc_tokens:long,full:array<long>,rest_ids:array<int>,rest_crc32:long>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = bpe.encoding(rank_file)
        for texts in batches:
            sizes, full, rests, sums = [], [], [], []
            for value in texts:
                ids = np.fromiter((i for part in bpe.text_ids(tokenizer, value.as_py() or "") for i in part), np.int32)
                ids = np.append(ids, np.int32(end))
                left = len(ids) - len(ids) % window
                sizes.append(len(ids))
                full.append([_checksum(ids[k : k + window]) for k in range(0, left, window)])
                rests.append(ids[left:])
                sums.append(_checksum(ids[left:]))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(full, pa.list_(pa.int64())), pa.array(rests, pa.list_(pa.int32())), pa.array(sums, pa.int64())],
                ["doc_tokens", "full", "rest_ids", "rest_crc32"],
            )

    return df.withColumn("cut", cut(F.col(text)))


def combinations(steps: int = STEPS) -> list[Counter]:
    """The ways to fill `steps` with up to three pieces, or with any number of pieces of two lengths."""
    found = {(a, b, steps - a - b) for a in range(1, steps // 3 + 1) for b in range(a, (steps - a) // 2 + 1)}
    for a in range(1, steps + 1):
        for times in range(1, steps // a + 1):
            left = steps - a * times
            found |= {(a,) * times + (b,) * (left // b) for b in range(a + 1, left + 1) if left % b == 0} if left else {(a,) * times}
    return [Counter(pieces) for pieces in sorted(found, key=lambda pieces: (len(pieces), pieces))]


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 for which a @ x comes closest to b, by active sets: few of its entries are above 0."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    least = 1e-9 * max(np.abs(a.T @ b).max(initial=0), 1e-300)
    for _ in range(3 * a.shape[1]):
        slope = np.where(used, -np.inf, a.T @ (b - a @ x))
        best = int(slope.argmax())
        if slope[best] <= least:
            break
        used[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            falling = used & (trial <= 0)
            if not falling.any():
                break
            x += np.min(x[falling] / (x[falling] - trial[falling] + 1e-300)) * (trial - x)
            used &= x > 1e-12
            x[~used] = 0
        x = trial
    return x


def repeats(counts: dict[int, int], tokens: int, window: int = WINDOW, steps: int = STEPS) -> list[tuple[int, Counter]]:
    """How often to repeat which combination, for `counts` rests of each length in steps.

    No more windows are begun than `tokens` fill, and no more rests used than there are.
    """
    ways, left = combinations(steps), np.zeros(steps + 1)
    for size, n in counts.items():
        if size <= steps:
            left[size] = n
    ways = [way for way in ways if all(left[size] for size in way)]
    if not ways:
        return []
    use = np.zeros((steps + 1, len(ways)))
    for k, way in enumerate(ways):
        use[list(way), k] = list(way.values())
    weight = np.arange(steps + 1.0)  # a long rest that finds no window costs more
    often = non_negative_least_squares(use * weight[:, None], left * weight)
    often *= min(tokens / window / max(often.sum(), 1e-300), 1)
    chosen = []
    for k in np.argsort(-often, kind="stable"):
        times = int(min(often[k], min(left[size] // n for size, n in ways[k].items())))
        if times:
            chosen.append((times, ways[k]))
            left -= times * use[:, k]
    return chosen


def _slots(chosen: list[tuple[int, Counter]]) -> list[tuple[int, int, int, int, int, int]]:
    """Per length, which positions go to a combination, how many to each of its windows, and where these begin."""
    taken, sequence, slots = Counter(), 0, []
    for times, way in chosen:
        slot = 0
        for size, n in sorted(way.items(), reverse=True):
            slots.append((size, taken[size], taken[size] + times * n, n, slot, sequence))
            taken[size] += times * n
            slot += n
        sequence += times
    return slots


def _filled(spare: DataFrame, room: DataFrame) -> DataFrame:
    """Cut `spare` rests to the `room` that they meet when both are laid end to end: a row per piece.

    Both tables have a row for each stretch, from `begin` to `end`. A task sees the stretches of
    one cell; between two borders in it lies one rest and one room.
    """
    cells = F.explode(F.sequence(F.floor(F.col("begin") / CELL), F.floor((F.col("end") - 1) / CELL))).alias("_cell")
    in_cells = lambda stretches, name: stretches.select(F.struct(*stretches.columns).alias(name), cells)
    borders = in_cells(spare, "rest").unionByName(in_cells(room, "room"), allowMissingColumns=True)
    start = F.greatest(F.coalesce("rest.begin", "room.begin"), F.col("_cell") * CELL)
    in_order = Window.partitionBy("_cell").orderBy("_from")
    between = borders.groupBy("_cell", start.alias("_from")).agg(F.max("rest").alias("rest"), F.max("room").alias("room")).select(
        "_from", F.last("rest", True).over(in_order).alias("rest"), F.last("room", True).over(in_order).alias("room"),
        F.coalesce(F.lead("_from").over(in_order), (F.col("_cell") + 1) * CELL).alias("_next"),
    )
    pieces = between.withColumn("_to", F.least("_next", "rest.end", "room.end")).where("_from < _to")
    return pieces.select(
        "rest._row", (F.col("_from") - F.col("rest.begin")).alias("start"), (F.col("_to") - F.col("_from")).alias("length"),
        F.col("room.sequence_id").alias("sequence_id"), (F.col("room.offset") + F.col("_from") - F.col("room.begin")).alias("offset"),
    )


def _with_sums(pieces: DataFrame, ids: DataFrame) -> DataFrame:
    """Add `ids_crc32` to the pieces of rests, whose ids are looked up once for each rest."""

    @F.arrow_udf("array<long>")
    def sums(rests: pa.Array, starts: pa.Array, lengths: pa.Array) -> pa.Array:
        found = []
        for rest, start, length in zip(rests, starts, lengths, strict=True):
            values = rest.values.to_numpy()
            found.append([_checksum(values[a : a + n]) for a, n in zip(start.as_py(), length.as_py(), strict=True)])
        return pa.array(found, pa.list_(pa.int64()))

    gathered = pieces.groupBy("_row").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("_pieces"))
    summed = gathered.join(ids, "_row").withColumn("_sums", sums("rest_ids", "_pieces.start", "_pieces.length"))
    each = F.posexplode("_pieces").alias("_k", "_piece")
    return summed.select(*ids.drop("rest_ids").columns, "_sums", each).select("*", "_piece.*", F.get("_sums", "_k").alias("ids_crc32"))


def pack(df: DataFrame, key: str = "doc_id", text: str = "text", window: int = WINDOW, end: int = 1, ranks: str | None = None) -> DataFrame:
    """`key`, `start`, `length`, `ids_crc32`, `doc_tokens`, `sequence_id`, `offset` for every piece of every document.

    A document's tokens are those of its whole text, then the id `end`; a NULL text is empty, and
    every row is a document, whatever its key. A piece is the `length` tokens after the first
    `start`; it stands at `offset` in the window `sequence_id`. Pieces of a window lie side by side
    from 0, and all windows but one are full. `ids_crc32` checks the ids of a piece, as 32-bit
    numbers with the low byte first.
    """
    cut = tokenized(df.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text", window, end, ranks)
    documents = stored(cut.select("_key", "cut.*").withColumn("_row", F.monotonically_increasing_id()), "packing")
    step = -(-window // STEPS)
    rest = F.size("rest_ids").cast("long")
    documents = documents.select("*", rest.alias("_rest"), F.ceil(rest / step).cast("int").alias("_size"), F.xxhash64("_row").alias("_place"), F.lit(0).alias("_all"))

    rests = documents.where("_rest > 0").select("_all", "_row", "_key", "doc_tokens", "_rest", "_size", "rest_crc32", "_place")
    histogram = rests.groupBy("_size").agg(F.count("*").alias("n"), F.sum("_rest").alias("tokens")).collect()
    chosen = repeats({r["_size"]: r.n for r in histogram}, sum(r.tokens for r in histogram), window, window // step)
    windows = sum(times for times, _ in chosen)

    # The table of combinations is small: one row per combination and length in it.
    slots = df.sparkSession.createDataFrame(_slots(chosen), "_length int, _first long, _last long, _each long, _slot long, _sequence long")
    mine = F.expr("_size = _length AND _at >= _first AND _at < _last")
    nth = F.col("_at") - F.col("_first")
    placed = numbered(rests, "_size", ["_place", "_row"], "_at", "_n").join(F.broadcast(slots), mine, "left")
    placed = stored(placed.select(*rests.columns, (F.col("_sequence") + F.floor(nth / F.col("_each"))).alias("sequence_id"), (F.col("_slot") + nth % F.col("_each")).alias("_slot")), "packing")
    side_by_side = F.sum("_rest").over(Window.partitionBy("sequence_id").orderBy("_slot")) - F.col("_rest")
    fitted = placed.where("sequence_id is not null").withColumn("offset", side_by_side)

    spare = placed.where("sequence_id is null")
    gaps = fitted.groupBy("_all", "sequence_id").agg(F.sum("_rest").alias("offset")).withColumn("_gap", window - F.col("offset")).where("_gap > 0")
    ends = lambda rows, amount: running_total(rows, "_all", ["_place", "_row"] if amount == "_rest" else ["sequence_id"], amount, "begin").withColumn("end", F.col("begin") + F.col(amount))
    gaps = stored(ends(gaps, "_gap").select("begin", "end", "sequence_id", "offset"), "packing")
    room, need = gaps.agg(F.coalesce(F.max("end"), F.lit(0))).first()[0], spare.agg(F.coalesce(F.sum("_rest"), F.lit(0))).first()[0]
    begin = F.col("id") * window + room
    more = df.sparkSession.range(-(-max(need - room, 0) // window)).select(
        begin.alias("begin"), (begin + window).alias("end"), (F.col("id") + windows).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    windows += -(-max(need - room, 0) // window)
    pieces = _filled(ends(spare, "_rest").select("begin", "end", "_row"), gaps.unionByName(more))
    # Of each length the last places are spare, which tells most other documents apart before the join.
    last = spare.groupBy("_size").agg(F.min("_place").alias("_least"))
    ids = documents.join(F.broadcast(last), "_size").where("_place >= _least").select("_row", "_key", "doc_tokens", "_rest", "rest_ids")
    cut_up = _with_sums(pieces, ids).withColumn("start", F.col("start") + F.col("doc_tokens") - F.col("_rest"))

    long_ones = documents.withColumn("_full", F.size("full").cast("long")).where("_full > 0").select("_all", "_row", "_key", "doc_tokens", "full", "_full")
    full = running_total(long_ones, "_all", ["_row"], "_full", "_before").select("*", F.posexplode("full").alias("_k", "ids_crc32"))
    full = full.select("*", (F.col("_k") * F.lit(window).cast("long")).alias("start"), F.lit(window).cast("long").alias("length"), (F.col("_before") + F.col("_k") + windows).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    fitted = fitted.select("*", (F.col("doc_tokens") - F.col("_rest")).alias("start"), F.col("_rest").alias("length"), F.col("rest_crc32").alias("ids_crc32"))
    columns = [F.col("_key").alias(key), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    return full.select(*columns).unionByName(fitted.select(*columns)).unionByName(cut_up.select(*columns))
