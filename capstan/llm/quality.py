"""Document quality from a line-labelling conditional random field.

Every line of a text is good or bad. A linear-chain model sees a line's own signs (length,
kinds of characters, repeated words) and those of the lines beside it; the forward-backward
marginals of its lines, weighted by length, give the share of good text, which is calibrated
to the probability that the document is good. Labels exist for documents only, so in training
all lines of a document carry its label; the chain and the length weighting absorb the odd
good line in a bad document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.crf import LinearChainCRF, blocks
from capstan.llm.tables import bounded_sample, text_groups

#: Labelled documents of each class that training reads, on average.
TRAINING_DOCUMENTS = 1500

#: Characters of the longest text that training reads, which bounds its memory; scoring reads all texts.
TRAINING_CHARS = 200_000

#: Lines whose features are worked out together.
LINES_AT_ONCE = 50_000

KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!#$%&*+/<=>@[\\]^_`{|}~", " \t\r")


def _kind_of_byte() -> np.ndarray:
    table = np.full(256, len(KINDS), np.uint8)  # letters beyond ASCII
    for k, characters in enumerate(KINDS):
        table[list(characters.encode())] = k
    table[ord("\n")] = 255
    return table


def _line_signs(lines: list[str]) -> np.ndarray:
    """What a line shows by itself: kinds of characters, length, words and their repetition."""
    kinds = _kind_of_byte()[np.frombuffer("\n".join([*lines, ""]).encode("utf-8", "replace"), np.uint8)]
    ends = np.flatnonzero(kinds == 255)
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = np.maximum(ends - starts, 1)
    shares = [np.add.reduceat(kinds == k, starts, dtype=np.int64) / size for k in range(len(KINDS) + 1)]
    words = [line.split() for line in lines]
    n_words = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words]) / np.maximum(n_words, 1)
    return np.column_stack(
        [*shares, np.log1p(size) / 5, np.log1p(n_words) / 5, distinct, distinct * np.log1p(n_words) / 5, np.minimum(size / np.maximum(n_words, 1), 30) / 10, ends == starts]
    )


@dataclass(frozen=True)
class Lines:
    """The lines of some texts, one text after another. An empty text is one empty line."""

    lines: list[str]
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Lines:
        lines_of = [text.split("\n") for text in texts]
        return cls([line for lines in lines_of for line in lines], np.array([len(lines) for lines in lines_of]))

    def chars(self) -> np.ndarray:
        return np.array([max(len(line), 1) for line in self.lines])

    def features(self) -> Iterator[np.ndarray]:
        """A row of features for each line, in pieces of `LINES_AT_ONCE` lines.

        A row holds the signs of the line and of the lines above and below it in its text.
        """
        first = np.zeros(len(self.lines), bool)
        first[np.cumsum(self.lengths) - self.lengths] = True
        last = np.roll(first, -1)
        for start in range(0, len(self.lines), LINES_AT_ONCE):
            end = min(start + LINES_AT_ONCE, len(self.lines))
            low, high = max(start - 1, 0), min(end + 1, len(self.lines))
            own, begins, closes = _line_signs(self.lines[low:high]), first[low:high], last[low:high]
            above, below = np.roll(own, 1, 0) * ~begins[:, None], np.roll(own, -1, 0) * ~closes[:, None]
            yield np.column_stack([np.ones(high - low), begins, closes, own, above, below])[start - low : end - low]


def _good_share(model: LinearChainCRF, texts: list[str]) -> np.ndarray:
    """The expected share of a text's characters that stand in good lines."""
    lines = Lines.of(texts)
    chars, starts = lines.chars(), np.cumsum(lines.lengths) - lines.lengths
    emissions = np.concatenate([features @ model.weights for features in lines.features()])
    good = model.marginals_of(emissions, lines.lengths)[:, 1] * chars
    return np.add.reduceat(good, starts) / np.add.reduceat(chars, starts)


@dataclass(frozen=True)
class QualityModel:
    """lines labels lines; documents turns a text's share of good lines into a probability.

    The latter is the same kind of model over sequences of one: a logistic regression.
    """

    lines: LinearChainCRF
    documents: LinearChainCRF

    def scores(self, texts: list[str]) -> np.ndarray:
        return self.documents.marginals(_as_features(_good_share(self.lines, texts)), np.ones(len(texts), int))[:, 1]


def _as_features(share: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(share)), share])


def train(documents: DataFrame, labels: DataFrame, text: str = "text", label: str = "quality", key: str = "doc_id", per_class: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Fit the line model on about `per_class` documents of each label (0 bad, 1 good).

    The sample is drawn by a hash of `key`, so a rerun learns the same. Rows without a label
    or key are left out, as are texts of more than `TRAINING_CHARS` characters. Long texts are
    learned from in blocks of lines. Without any labelled document every text scores 0.5.
    """
    sample = bounded_sample(labels.where(F.col(label).isin(0, 1)), label, key, per_class).withColumnRenamed(label, "_label")
    short = documents.select(key, text).where(F.coalesce(F.length(text), F.lit(0)) <= TRAINING_CHARS)
    rows = short.join(F.broadcast(sample), key).toPandas().sort_values([key, "_label"], kind="stable")
    if not len(rows):
        width = next(Lines.of([""]).features()).shape[1]
        return QualityModel(LinearChainCRF(np.zeros((width, 2)), np.zeros((2, 2))), LinearChainCRF(np.zeros((2, 2)), np.zeros((2, 2))))
    texts, labels = [t or "" for t in rows[text]], rows["_label"].to_numpy(int)
    found = Lines.of(texts)
    lines = LinearChainCRF.fit(np.concatenate(list(found.features())), np.repeat(labels, found.lengths), blocks(found.lengths)[1])
    return QualityModel(lines, LinearChainCRF.fit(_as_features(_good_share(lines, texts)), labels, np.ones(len(texts), int), rounds=400))


def score(df: DataFrame, model: QualityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add `to`, the quality of each whole text from 0 to 1; higher is better.

    NULL counts as an empty text, which scores as a single empty line. A column that already
    has the name `to` is replaced; all others stay.
    """

    @F.arrow_udf("double")
    def quality(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.scores(group) for group in text_groups(value.as_py() for value in texts)]
            yield pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())

    return df.withColumn(to, quality(F.col(text)))
