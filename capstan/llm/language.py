"""Language identification, word first, backing off to character n-grams.

A known word scores by its log frequency in each language. An unseen word scores by the
longest of its character n-grams that are known: all of length four, else of length three,
and so on. The mean over the words of a text ranks the languages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from capstan.llm.tables import bounded_sample, text_groups

#: Labelled documents of each language that training reads, on average.
TRAINING_DOCUMENTS = 1000

#: A word must occur this often in the training documents to be known.
KNOWN_FROM = 2

LONGEST_GRAM = 4

#: Unseen words whose scores a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000

#: Confidence is that of so many average words of the text.
EVIDENCE_WORDS = 10

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")


def _grams(word: str, size: int) -> list[str]:
    framed = f" {word} "
    return [framed[i : i + size] for i in range(len(framed) - size + 1)]


def _log_shares(counts: dict[str, np.ndarray], n_languages: int) -> np.ndarray:
    """Log frequency of each entry in each language, with half a count added to all."""
    seen = np.array(list(counts.values())).reshape(len(counts), n_languages)
    return np.log((seen + 0.5) / (seen.sum(0) + 0.5 * max(len(seen), 1))).astype(np.float32)


@dataclass(frozen=True)
class LanguageModel:
    """Entries and their scores, a row each; grams of all lengths lie in one list."""

    languages: list[str]
    words: list[str]
    word_scores: np.ndarray
    grams: list[str]
    gram_scores: np.ndarray


class Scorer:
    """Scores texts; remembers the scores of unseen words while there are not too many."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.grams = dict(zip(model.grams, range(len(model.grams)), strict=True))
        self.gram_scores = np.concatenate([model.gram_scores, np.zeros((1, len(model.languages)), np.float32)])
        self.forget()

    def forget(self) -> None:
        self.rows = dict(zip(self.model.words, range(len(self.model.words)), strict=True))
        self.table = self.model.word_scores

    def _longest_known(self, word: str) -> list[int]:
        for size in range(LONGEST_GRAM, 0, -1):
            if found := [self.grams[gram] for gram in _grams(word, size) if gram in self.grams]:
                return found
        return [len(self.grams)]

    def _meet(self, words: set[str]) -> None:
        unseen = sorted(words.difference(self.rows))
        if not unseen:
            return
        grams = [self._longest_known(word) for word in unseen]
        sizes = np.array([len(g) for g in grams])
        sums = np.add.reduceat(self.gram_scores[[row for g in grams for row in g]], np.cumsum(sizes) - sizes)
        self.rows.update(zip(unseen, range(len(self.rows), len(self.rows) + len(unseen)), strict=True))
        self.table = np.concatenate([self.table, (sums / sizes[:, None]).astype(np.float32)])

    def means(self, texts: list[list[str]]) -> np.ndarray:
        """The mean score in each language of the words of each text, none of them empty."""
        if len(self.rows) > len(self.model.words) + REMEMBERED_WORDS:
            self.forget()
        self._meet(set().union(*texts))
        sizes = np.array([len(words) for words in texts])
        rows = np.fromiter((self.rows[word] for words in texts for word in words), np.int64, sizes.sum())
        return np.add.reduceat(self.table[rows], np.cumsum(sizes) - sizes, dtype=np.float64) / sizes[:, None]


def _words(text: str) -> list[str]:
    words = WORD.findall(text.lower())
    return words if any(c.isalpha() for word in words for c in word) else []


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id", per_language: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn word and n-gram frequencies from about `per_language` documents of each language.

    The sample is drawn by a hash of `key`. Its words are counted on the executors, so the
    driver sees one row per language and word of a bounded sample. Rows with a NULL language
    are left out.
    """
    chosen = bounded_sample(labelled, lang, key, per_language)
    sample = labelled.select(key, lang, text).join(F.broadcast(chosen), [key, lang])
    word = F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"\p{L}+"), F.lit(0)))
    counted = sample.select(F.col(lang).alias("lang"), word.alias("word")).groupBy("lang", "word").count()
    rows = counted.where(F.col("count") >= KNOWN_FROM).toPandas().sort_values(["lang", "word"])
    languages = sorted(set(rows["lang"]))
    place = {name: k for k, name in enumerate(languages)}
    counts = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(LONGEST_GRAM + 1)]
    for name, found, count in rows.itertuples(index=False):
        counts[0][found][place[name]] += count
        for size in range(1, LONGEST_GRAM + 1):
            for gram in _grams(found, size):
                counts[size][gram][place[name]] += count
    grams = [gram for by_size in counts[1:] for gram in by_size]
    gram_scores = np.concatenate([_log_shares(by_size, len(languages)) for by_size in counts[1:]])
    return LanguageModel(languages, list(counts[0]), _log_shares(counts[0], len(languages)), grams, gram_scores)


def predict(df: DataFrame, model: LanguageModel, text: str = "text", to: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add `to`, the language of each whole text, and `score`, the confidence from 0 to 1.

    A NULL text, or one without any letter, is `und` with score 0, as is every text when the
    model knows no language. Ties go to the first language by name. Columns that already have
    these names are replaced; all others stay.
    """

    @F.arrow_udf("struct<lang string, score double>")
    def language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scorer = Scorer(model)
        for texts in batches:
            names, sure = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            done = 0
            for group in text_groups(value.as_py() for value in texts):
                words = list(map(_words, group))
                at = [k for k, found in enumerate(words) if found and model.languages]
                if at:
                    means = scorer.means([words[k] for k in at])
                    evidence = np.minimum([len(words[k]) for k in at], EVIDENCE_WORDS)
                    names[np.add(at, done)] = np.array(model.languages, object)[means.argmax(1)]
                    sure[np.add(at, done)] = 1 / np.exp((means - means.max(1, keepdims=True)) * evidence[:, None]).sum(1)
                done += len(group)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(sure, pa.float64())], ["lang", "score"])

    found = language(F.col(text))
    return df.withColumns({to: found["lang"], score: found["score"]})
