"""The stages of the corpus pipeline on small tables with odd rows."""

from collections import Counter

import corpus_pipeline
from tests.llm.odd_rows import ODD, documents


def test_mix_takes_repeated_rows_and_rows_without_id_once_each(spark):
    docs = documents(spark, {1: "a b c", 2: "d e"})
    docs = docs.union(docs).union(documents(spark, {None: "f g h i"}))
    mixed = corpus_pipeline.mix_to_weights(spark, docs, "")
    assert mixed.columns == docs.columns
    assert Counter(r.text for r in mixed.collect()) == {"a b c": 2, "d e": 2, "f g h i": 1}


def test_passages_keep_other_columns_and_odd_rows(spark):
    passage = " ".join(f"word{i}" for i in range(80))
    texts = ODD | {20: f"{passage}\nfirst of two", 21: f"second of two\n{passage}"}
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, documents(spark, texts), "").collect()}
    assert {r.removed for r in cut.values()} == {"x"} and {r.score for r in cut.values()} == {"y"}
    assert cut[20].text == texts[20] and "word40" not in cut[21].text and "second of two" in cut[21].text
    assert cut[21].n_chars == len(cut[21].text)
    assert set(cut) == set(texts)


def test_one_of_each_group_of_near_duplicates_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, {5: text, 3: text + " end", 9: "another text", 7: None}), "")
    assert {r.doc_id for r in kept.collect()} == {3, 7, 9}


def test_stages_take_an_empty_table(spark):
    empty = documents(spark, {1: "x"}).limit(0)
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, empty, "").count() == 0, name
