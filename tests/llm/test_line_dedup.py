from pyspark.sql import functions as F

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.line_dedup import dedup_lines, lines_of

PASSAGE = ("Every repeated passage of this made up text has several sentences. They follow one another in the same order! "
           "A third one makes the run long enough to be cut. And so does the last.")


def test_later_copies_go_and_the_first_stays(spark):
    texts = {1: f"Own start.\n{PASSAGE} Own end.", 2: f"Another beginning without a stop\n{PASSAGE}\nTail of two.",
             3: f"Hello. {PASSAGE} Between. {PASSAGE}", 4: "They follow one another in the same order! Nothing else here.", 5: PASSAGE}
    found = {r.doc_id: r for r in dedup_lines(spark, documents(spark, texts)).collect()}
    assert {i: found[i].text.strip() for i in texts} == {
        1: texts[1], 2: "Another beginning without a stop\nTail of two.", 3: "Hello. Between.", 4: texts[4], 5: ""}
    assert found[1].removed == [] and len(found[3].removed) == 2


def test_odd_rows_and_copies_of_rows(spark):
    docs = documents(spark, {k: v for k, v in ODD.items() if k != 7})
    found = {r.doc_id: r.text for r in dedup_lines(spark, docs.union(docs)).collect()}
    assert found == {k: v for k, v in ODD.items() if k != 7}
    assert dedup_lines(spark, docs.limit(0)).count() == 0


def test_lines_join_to_the_text(spark):
    texts = {1: "A. B!\n\n c?? d", 2: "...\n", 3: "no end", 4: "\n\nx"}
    rows = documents(spark, texts).select("doc_id", lines_of(F.col("text")).alias("lines")).collect()
    assert {r.doc_id: "".join(r.lines) for r in rows} == texts


def test_each_pair_of_lines_meets_its_own_first_place(spark):
    # Made up sentences; each first occurs next to others than in the repeated passage.
    lines = [f"Sentence number {w} of this passage is here to be found again. " for w in ("one", "two", "three", "four", "five")]
    texts = {i: f"Start {i}. {line}End {i}." for i, line in enumerate(lines)} | {10: "".join(lines), 11: "Own words. " + "".join(lines)}
    found = {r.doc_id: r.text for r in dedup_lines(spark, documents(spark, texts)).collect()}
    assert found == texts | {11: "Own words. "}


def test_single_long_lines_are_found(spark):
    long = [" ".join(f"word{i}{k}" for k in range(51)) + ". " for i in range(20)]
    texts = {i: f"Before {i}. {line}After {i}." for i, line in enumerate(long + long)}
    found = {r.doc_id: r.text for r in dedup_lines(spark, documents(spark, texts)).collect()}
    assert found == {i: texts[i] if i < 20 else f"Before {i}. After {i}." for i in texts}
