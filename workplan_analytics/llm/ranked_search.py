"""Ranked search of documents by the terms that they share with given items.

Tasks deal their documents to grids with a row for each term and a column for
each document. A K2-treap stores a grid as a compressed quadtree: cells without
any posting are left out, and every other cell has the highest impact inside.
All terms of an item go down their rows together. The ranges of documents with
the highest possible score are opened first, and ranges that cannot reach the
results any more are never opened. Spark ranks the best of all grids.

Scores are whole numbers. A term that ``df`` of ``N`` documents hold weighs
``floor(1000 * ln((2N + 2) / (2df + 1)))``; its impact on a document grows with
its number of occurrences and falls with the document's length.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from workplan_analytics.llm.storage import keep, table

#: Documents in a grid, ranges opened at once, and items searched for in one
#: pass over the documents.
GRID_DOCUMENTS, WIDTH, PASS_ITEMS = 1 << 14, 512, 2_000
TOP = 20
#: Terms are runs of ASCII letters and digits and of all other characters that
#: are not ASCII; A-Z count as lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b) in string.digits + string.ascii_lowercase else ord(chr(b).lower()) if chr(b) in string.ascii_uppercase
                   else 32 for b in range(256))
#: How many children a cell has before each quadrant, by its set of children.
EARLIER = np.array([[(mask & ((1 << q) - 1)).bit_count() for q in range(4)] for mask in range(16)], np.int32)


def terms(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


class K2Treap:
    """A sparse grid of positive values with the highest value of every cell.

    Rows are split from the top and columns down to the bottom, so a longer
    side has levels of its own. Cells are numbered level by level: 0 stands for
    an empty one, 1 for the whole grid, and the children of a cell follow those
    of the cells before it, so their sets say where each child is.
    """

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int, n_columns: int):
        self.row_bits, self.column_bits = (max(n - 1, 0).bit_length() for n in (n_rows, n_columns))
        self.depth = max(self.row_bits, self.column_bits)
        cells = np.zeros(len(rows), np.int64)
        for level in range(self.depth):
            column_bit = columns >> (self.depth - 1 - level) & 1 if level >= self.depth - self.column_bits else 0
            cells = cells << 2 | self.row_turn(rows, level) << 1 | column_bit
        order = np.argsort(cells)
        cells, most = cells[order], values[order].astype(np.int32)
        levels = [(most, np.zeros(len(cells), np.uint8))]
        for _ in range(self.depth if len(cells) else 0):
            starts = np.flatnonzero(np.diff(cells >> 2, prepend=-1))
            children = np.bitwise_or.reduceat(np.left_shift(1, cells & 3).astype(np.uint8), starts)
            most, cells = np.maximum.reduceat(most, starts), cells[starts] >> 2
            levels.append((most, children))
        self.most = np.concatenate([np.zeros(1, np.int32), *[m for m, _ in reversed(levels)]])
        self.children = np.concatenate([np.zeros(1, np.uint8), *[c for _, c in reversed(levels)]])
        self.first = np.cumsum(np.bitwise_count(self.children), dtype=np.int32) - np.bitwise_count(self.children) + 2

    def row_turn(self, rows: np.ndarray, level: int) -> np.ndarray:
        """The half of its cell that each row goes to, from ``level`` down."""
        return rows >> (self.row_bits - 1 - level) & 1 if level < self.row_bits else np.zeros_like(rows)

    def step(self, cells: np.ndarray, quadrants: np.ndarray) -> np.ndarray:
        children = self.children[cells]
        return np.where(children >> quadrants & 1, self.first[cells] + EARLIER[children, quadrants], 0)

    def best(self, rows: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` columns with the highest weighted sums over some rows, if
        above 0, with these sums; the first columns come first among equals.
        All sums must be exact in doubles."""
        turns = np.stack([self.row_turn(rows, level) << 1 for level in range(self.depth + 1)]).astype(np.uint8)
        cells = np.full((1, len(rows)), 1 if len(self.most) > 1 else 0)
        level = self.depth - self.column_bits
        for above in range(level):
            cells = self.step(cells, turns[above])
        found, sums = np.zeros(0, np.int64), np.zeros(0)
        start, level, most = np.zeros(1, np.int64), np.full(1, level), self.most[cells] @ weights
        while len(start):
            done = level == self.depth
            if done.any():
                found, sums = np.append(found, start[done]), np.append(sums, most[done])
                order = np.lexsort((found, -sums))[:k]
                found, sums = found[order], sums[order]
            open_ = ~done & (most > 0) & (most >= (sums[-1] if len(sums) == k else 0))
            start, level, most, cells = start[open_], level[open_], most[open_], cells[open_]
            if len(start) > WIDTH:
                order = np.argpartition(-most, WIDTH)
                start, level, most, cells = start[order], level[order], most[order], cells[order]
            now = slice(0, WIDTH)
            turn, half = turns[level[now]], 1 << (self.depth - 1 - level[now])
            lower, upper = self.step(cells[now], turn), self.step(cells[now], turn | 1)
            opened = np.concatenate([lower, upper])
            start = np.concatenate([start[now], start[now] + half, start[WIDTH:]])
            level = np.concatenate([level[now] + 1, level[now] + 1, level[WIDTH:]])
            most = np.concatenate([self.most[opened] @ weights, most[WIDTH:]])
            cells = np.concatenate([opened, cells[WIDTH:]])
        above = sums > 0
        return found[above], sums[above]


def _postings(docs: DataFrame, vocabulary: dict[bytes, int], kind: str) -> DataFrame:
    """``id, n_terms, terms, times``: how many terms each document has, and which
    of the vocabulary how often."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, found = [], []
            for text in batch["text"]:
                words = terms(text.as_buffer().to_pybytes())
                times = Counter(map(vocabulary.get, words))
                del times[None]
                sizes.append(len(words))
                found.append(times)
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(sizes, pa.int64()), pa.array([list(t) for t in found], pa.list_(pa.int32())),
                pa.array([list(t.values()) for t in found], pa.list_(pa.int32()))], ["id", "n_terms", "terms", "times"])

    return docs.mapInArrow(count, f"id {kind}, n_terms long, terms array<int>, times array<int>")


def _search(spark: SparkSession, docs: DataFrame, items: list[Row], item_type: DataType, k: int) -> DataFrame:
    """The best documents of some items, from one pass over the documents."""
    kind = docs.schema["id"].dataType
    asked = [Counter(terms((i["text"] or "").encode())) for i in items]
    vocabulary = {t: n for n, t in enumerate(dict.fromkeys(t for a in asked for t in a))}
    postings = keep(spark, _postings(docs, vocabulary, kind.simpleString()), "postings")
    n_docs, n_terms = postings.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = np.zeros(len(vocabulary), np.int64)
    for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        holding[term] = df
    # Rows of common terms lie together, which leaves more of the grid empty.
    row_of = np.empty(len(vocabulary), np.int64)
    row_of[np.argsort(-holding, kind="stable")] = np.arange(len(vocabulary))
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()]
    queries = [(n, item["id"], row_of[[vocabulary[t] for t in a]], np.array([weight[vocabulary[t]] * times for t, times in a.items()], float))
               for n, (item, a) in enumerate(zip(items, asked)) if a]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def best(waiting: list[pa.RecordBatch]) -> pa.RecordBatch:
            part = pa.Table.from_batches(waiting)
            part = part.take(pc.sort_indices(part["id"])).combine_chunks()
            length, found, times = (part[c].chunk(0) for c in ("n_terms", "terms", "times"))
            column = np.repeat(np.arange(len(part)), found.value_lengths())
            times = times.flatten().to_numpy().astype(np.int64)
            short = 75 + 25 * length.to_numpy() * n_docs // n_terms
            grid = K2Treap(row_of[found.flatten()], column, 1_000_000_000 * times // (1000 * times + 12 * short[column]), len(vocabulary), len(part))
            rows = [(n, item, c, int(s)) for n, item, at, weights in queries for c, s in zip(*grid.best(at, weights, k))]
            n, item, columns, score = zip(*rows) if rows else ((), (), (), ())
            return pa.RecordBatch.from_arrays([
                pa.array(n, pa.int32()), pa.array(item, to_arrow_type(item_type)), part["id"].chunk(0).take(pa.array(columns, pa.int64())),
                pa.array(score, pa.int64())], ["item", "item_id", "doc_id", "score"])

        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, GRID_DOCUMENTS):
                waiting.append(batch.slice(start, GRID_DOCUMENTS))
                size += waiting[-1].num_rows
                if size >= GRID_DOCUMENTS:
                    yield best(waiting)
                    waiting, size = [], 0
        if waiting:
            yield best(waiting)

    found = postings.where("size(terms) > 0").mapInArrow(search, f"item int, item_id {item_type.simpleString()}, doc_id {kind.simpleString()}, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def ranked_search(spark: SparkSession, docs: DataFrame, items: DataFrame, k: int = TOP, id_col: str = "doc_id",
                  item_id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` documents that match each item
    best, with a score above 0, equal scores by rising document id.

    Every row of ``items`` is an item of its own and every row of ``docs`` a
    document, also where ids repeat. Null texts have no terms; items without
    terms and documents without any find nothing. Null ids come last among
    equals. Other columns are ignored; an empty table gives an empty result.
    Items come to the driver in lots of 2,000, and the documents are read once
    for each lot.
    """
    plain = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    asked = items.select(F.col(item_id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = asked.schema["id"].dataType
    result = None
    for lot in batched(asked.toLocalIterator(), PASS_ITEMS):
        found = _search(spark, plain, list(lot), item_type, k)
        result = found if result is None else result.union(found)
    if result is None:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id {plain.schema['id'].dataType.simpleString()}, score long")
    return result


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search(spark, table(spark, folder, "documents"), table(spark, folder, "benchmark"))
