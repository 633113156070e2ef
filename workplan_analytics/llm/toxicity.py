"""Toxicity scores that see through disguised spelling.

A noisy-channel decoder reads a suspicious word (``1d10t``, ``i.d.i.o.t``,
``idiooot``) as a lattice of the letters each character may stand for and takes
the path that a character model of the corpus finds likeliest. Restored words
are then scored by a classifier learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from workplan_analytics.llm.storage import table

#: Letters of the character model; index 0 is the word boundary.
LETTERS = "\0abcdefghijklmnopqrstuvwxyzßàáâäçèéêëìíîïñòóôöùúûüœ"
SIZE = len(LETTERS)
#: What a disguising character may stand for ("" means: nothing).
DISGUISES = {
    "0": ("o",), "1": ("i", "l"), "2": ("z",), "3": ("e",), "4": ("a",), "5": ("s",), "6": ("g", "b"), "7": ("t",),
    "8": ("b",), "9": ("g",), "@": ("a",), "$": ("s",), "!": ("i",), "|": ("i", "l"), "+": ("t",), "€": ("e",),
    "*": ("", "a", "e", "i", "o", "u"), ".": ("",), "-": ("",), "_": ("",), " ": ("",), "'": ("",), ",": ("",),
}
DISGUISE_COST, REPEAT_COST = 0.7, 0.4
PUNCTUATION = ".,;:!?\"'()[]{}<>«»¿¡*#%&$|/\\=~`^"
SPACED = re.compile(r"(?<!\w)\w(?:[ .*_-]\w){3,}(?!\w)")
TRIPLE = re.compile(r"([^\W\d_])\1\1")
#: Labelled documents that the classifier is fitted on, at most.
FIT_ROWS = 10_000
THRESHOLD = 0.7
WORDS_KEPT = 300_000


def letter_counts(docs: DataFrame) -> np.ndarray:
    """Counts of letter triples in all texts, a fixed-size cube."""
    index = np.zeros(0x180, np.int64)
    index[[ord(c) for c in LETTERS]] = np.arange(SIZE)

    def add(total: np.ndarray, texts: list[str]) -> None:
        points = np.frombuffer(f"\0\0{'\0\0'.join(texts).lower()}\0".encode("utf-32-le", "replace"), "<u4")
        c = index[np.minimum(points, len(index) - 1)]
        total += np.bincount((c[:-2] * SIZE + c[1:-1]) * SIZE + c[2:], minlength=SIZE ** 3)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, texts, waiting = np.zeros(SIZE ** 3, np.int64), [], 0
        for batch in batches:
            for text in batch["text"].dropna():
                texts.append(text)
                waiting += len(text)
                if waiting > 1_000_000:
                    add(total, texts)
                    texts, waiting = [], 0
        add(total, texts)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"triple": seen, "n": total[seen]})

    rows = docs.select("text").mapInPandas(count, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toPandas()
    cube = np.zeros(SIZE ** 3)
    cube[rows["triple"]] = rows["n"]
    return cube.reshape(SIZE, SIZE, SIZE)


def letter_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a letter after two others, backed off."""
    one = counts.sum((0, 1)) + 1
    two = counts.sum(0) + 5 * one / one.sum()
    two = two / two.sum(1, keepdims=True)
    three = counts + 5 * two
    return -np.log(three / three.sum(2, keepdims=True))


def restore(token: str, costs: np.ndarray) -> str:
    """The likeliest plain spelling of a disguised lower-case word: a Viterbi
    search over what each character may stand for, ending at a word boundary."""
    paths = {(0, 0): (0.0, "")}
    for char in token:
        at = LETTERS.find(char)
        options = ((char, 0.0),) if at > 0 else tuple((c, DISGUISE_COST) for c in DISGUISES.get(char, ("",)))
        new: dict[tuple[int, int], tuple[float, str]] = {}
        for (a, b), (cost, word) in paths.items():
            steps = [((a, b), cost + REPEAT_COST, word)] if at > 0 and at == b else []
            for c, extra in options:
                if c:
                    i = LETTERS.index(c)
                    steps.append(((b, i), cost + extra + costs[a, b, i], word + c))
                else:
                    steps.append(((a, b), cost + extra, word))
            for state, total, text in steps:
                if state not in new or total < new[state][0]:
                    new[state] = total, text
        paths = new
    return min((cost + costs[a, b, 0], word) for (a, b), (cost, word) in paths.items())[1]


class Features:
    """Features of words: the plain word and its first 4 and 5 letters, which
    its inflected forms share."""

    def __init__(self, costs: np.ndarray):
        self.costs = costs

    def plain(self, word: str) -> str:
        word = word.strip(PUNCTUATION) or word
        if word.isalpha() and not TRIPLE.search(word):
            return word
        return restore(word, self.costs) if any(c.isalpha() for c in word) else ""

    def of_word(self, word: str) -> tuple[str, ...]:
        w = self.plain(word)
        return (w + "$", *(w[:n] for n in (4, 5) if len(w) >= n)) if len(w) > 2 else ()

    @staticmethod
    def tokens(text: str | None) -> set[str]:
        text = (text or "").lower()
        return set(text.split()).union(SPACED.findall(text))


def _document_features(evidence: list[float], n_words: int) -> tuple[float, ...]:
    top = sorted(evidence, reverse=True)[:3] + [0.0] * 3
    return (*top[:3], log(1 + n_words))


def _strength(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return max(0.0, log((toxic + 0.5) / (n_toxic + 1)) - log((clean + 0.5) / (n_clean + 1)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights (the last one is the intercept) by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on).

    ``docs`` needs ``doc_id, text``; ``labels`` holds ``doc_id, toxic`` of the
    documents to learn from, of which at most ``fit_rows``, by hash of the id,
    fit the classifier. The letter counts come from all of ``docs``. Null and
    empty texts get the score of a text without any evidence; without labels
    of both kinds every score is 0. Other columns pass through.
    """
    costs = letter_costs(letter_counts(docs))
    chosen = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").persist()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        features, seen = Features(costs), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[toxic].update({f for w in features.tokens(text) for f in features.of_word(w)})
                seen[toxic][""] += 1
        yield pd.DataFrame([(f, t, n) for t in (0, 1) for f, n in seen[t].items()], columns=["feature", "toxic", "n"])

    counts = sample.mapInPandas(count, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean")).persist()
    totals = counts.where("feature = ''").first()
    if not totals or not totals.toxic or not totals.clean:
        return docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    n_toxic, n_clean = totals.toxic, totals.clean
    marked = counts.where(f"feature != '' and toxic >= {max(2, n_toxic // 500)} and toxic * {n_clean} > 3 * clean * {n_toxic}")
    lexicon = {r.feature: (r.toxic, r.clean) for r in marked.collect()}

    def evidence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Of the labelled rows, each seen as if it were not among them."""
        features = Features(costs)
        for batch in batches:
            rows = []
            for text, toxic in zip(batch["text"], batch["toxic"]):
                tokens = features.tokens(text)
                found = [max((_strength(lexicon[f][0] - toxic, lexicon[f][1] - (1 - toxic), n_toxic, n_clean)
                              for f in features.of_word(w) if f in lexicon), default=0.0) for w in tokens]
                rows.append((*_document_features(found, len(tokens)), toxic))
            yield pd.DataFrame(rows, columns=["a", "b", "c", "d", "toxic"])

    known = sample.mapInPandas(evidence, "a double, b double, c double, d double, toxic int").toPandas().to_numpy(float)
    sample.unpersist()
    counts.unpersist()
    weights = fit_logistic(known[:, :-1], known[:, -1])
    strength = {f: _strength(*n, n_toxic, n_clean) for f, n in lexicon.items()}

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, known_words = Features(costs), {}
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                tokens, found = features.tokens(text), []
                if len(known_words) > WORDS_KEPT:
                    known_words.clear()
                for w in tokens:
                    s = known_words.get(w)
                    if s is None:
                        s = known_words[w] = max((strength.get(f, 0.0) for f in features.of_word(w)), default=0.0)
                    if s:
                        found.append(s)
                rows.append(_document_features(found, len(tokens)))
            z = np.c_[np.array(rows, float).reshape(-1, 4), np.ones(len(rows))] @ weights
            yield batch.append_column("score", pa.array(1 / (1 + np.exp(-np.clip(z, -30, 30)))))

    kept = docs.drop("score", "predicted")
    return kept.mapInArrow(score, StructType([*kept.schema, StructField("score", DoubleType())])).withColumn(
        "predicted", (F.col("score") >= THRESHOLD).cast("int"))


def held_out() -> Column:
    """Whether a document's label is kept from the classifier (one in three)."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 1


def labels_to_learn(labels: DataFrame) -> DataFrame:
    """The labels that the classifier may learn from."""
    return labels.select("doc_id", "toxic").where(~held_out())


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return score_toxicity(docs, labels_to_learn(table(spark, folder, "labels"))).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")
