import random
import re
from collections import Counter

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm.quality_rules import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measured(text):
    text = text or ""
    w = WORD.findall(text)
    windows = list(zip(w, w[1:], w[2:]))
    n = Counter(windows)
    repeated = {i + k for i, g in enumerate(windows) if n[g] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
            len(w) < 50 or 100 * len(repeated) > 50 * len(w))


def test_measures_match_a_plain_count(spark):
    rng = random.Random(2)
    texts = {100 + i: "".join(rng.choice(["the ", "a ", "B# ", "cat\n", "x|y ", "é \n"]) for _ in range(rng.randrange(120))) for i in range(60)}
    texts |= ODD
    found = quality_rules(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measured(texts[r.doc_id])
        assert not (r.base_failed and r.kept)


def test_clean_prose_stays_and_junk_goes(spark):
    rng = random.Random(3)
    vocabulary = ["the", "of", "and", *["".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(500)]]
    prose = " ".join(rng.choice(vocabulary) for _ in range(200)) + " the end"
    texts = {1: prose, 2: prose.upper(), 3: prose.replace(" ", "%%% "), 4: "buy the best now " * 60}
    assert {r.doc_id: r.kept for r in quality_rules(documents(spark, texts)).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_empty_table(spark):
    assert quality_rules(documents(spark, {1: "x"}).limit(0)).count() == 0
