import random
from itertools import combinations

from tests.llm.odd_rows import ODD, documents
from workplan_analytics.llm import near_duplicates as near_duplicates_module
from workplan_analytics.llm.near_duplicates import near_duplicates


def shingles(text, size):
    w = (text or "").lower().split()
    return {tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if len(w) >= size else {tuple(w)} if w else set()


def expected(texts, size):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group


def test_groups_match_all_pairs(spark):
    rng = random.Random(8)
    vocabulary = ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    texts, i = {}, 0
    for _ in range(25):
        base = [rng.choice(vocabulary) for _ in range(rng.randrange(1, 150))]
        for _ in range(rng.randrange(1, 9)):
            copy = [rng.choice(vocabulary) if rng.random() < 0.03 else w for w in base]
            texts[i := i + 1] = " ".join(copy).title() if i % 3 else " ".join(copy)
    for size in (2, 5):
        found = near_duplicates(spark, documents(spark, texts), shingle_words=size).collect()
        assert {r.doc_id: r.component_id for r in found} == expected(texts, size)
        assert all(r.kept == (r.doc_id == r.component_id) and r.n_shingles == len(shingles(texts[r.doc_id], size)) for r in found)


def test_odd_rows(spark):
    docs = documents(spark, ODD)
    found = near_duplicates(spark, docs.union(docs)).collect()
    assert {r.doc_id: r.component_id for r in found} == {**{i: i for i in ODD}, 7: 4} and len(found) == 2 * len(ODD)
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_pairs_within_a_widespread_template(spark):
    template = [f"t{k}" for k in range(85)]
    texts = {i: " ".join(template + [f"own{i}x{k}" for k in range(15)]) for i in range(250)}
    twins = {250 + i: i for i in range(0, 250, 10)}
    texts |= {j: " ".join(texts[i].split()[:95] + [f"own{j}x{k}" for k in range(5)]) for j, i in twins.items()}
    found = near_duplicates(spark, documents(spark, texts), shingle_words=1).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: twins.get(i, i) for i in texts}


def test_a_large_group_is_not_sent_to_finer_parts_for_the_sake_of_one_text(spark, monkeypatch):
    signed = spark.range(301).selectExpr("id as doc_id", "100L as n_shingles", f"sequence(1L, {near_duplicates_module.BANDS}L) as bands")
    members = signed.selectExpr("doc_id", "posexplode(bands) as (band, bucket)")
    found = spark.range(300).selectExpr("id", "0L as component")
    rows, keep = {}, near_duplicates_module.keep

    def counted(spark, df, purpose):
        df = keep(spark, df, purpose)
        rows[purpose] = df.count()
        return df

    monkeypatch.setattr(near_duplicates_module, "keep", counted)
    pairs = near_duplicates_module._finer_candidates(spark, members, signed, found, 80).collect()
    assert pairs and all(r.b == 300 for r in pairs)
    assert max(rows.values()) <= members.count()
