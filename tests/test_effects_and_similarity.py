import itertools
import random
import unicodedata

import numpy as np
import pytest

from tests.builders import snapshot, ts
from workplan_analytics.operators.effects import two_way_effects
from workplan_analytics.operators.similarity import similar_sets
from workplan_analytics.plans.catalogue import similar_delivery_names
from workplan_analytics.plans.evaluation import evaluator_leniency


def solved(cells):
    """Mean and row effects by the full normal equations."""
    rows, columns = (list(dict.fromkeys(c[k] for c in cells)) for k in (0, 1))
    mean = np.mean([v for *_, v in cells])
    matrix, right = np.eye(len(rows) + len(columns)), np.zeros(len(rows) + len(columns))
    for r, c, v in cells:
        at = [rows.index(r), len(rows) + columns.index(c)]
        matrix[np.ix_(at, at)] += 1
        right[at] += v - mean
    return mean, dict(zip(rows, np.linalg.solve(matrix, right)))


@pytest.mark.parametrize("n_rows, n_columns, n", [(40, 8, 300), (3, 1, 60), (30, 30, 45), (1, 1, 1)])
def test_effects_equal_a_direct_solution(spark, n_rows, n_columns, n):
    rng = random.Random(n)
    cells = [(rng.choice([None, *range(n_rows)]), rng.choice([None, *range(n_columns)]), rng.randint(1, 5)) for _ in range(n)]
    found = {r.i: r for r in two_way_effects(spark.createDataFrame(cells, "i int, j int, v int"), "i", "j", "v").collect()}
    mean, effects = solved(cells)
    assert found.keys() == effects.keys()
    for key, effect in effects.items():
        assert found[key].mean == pytest.approx(mean, abs=1e-9) and found[key].effect == pytest.approx(effect, abs=1e-9)
        assert found[key].n == sum(c[0] == key for c in cells)


def test_equal_values_and_empty_tables_have_no_effects(spark):
    same = spark.createDataFrame([(1, 1, 3), (2, 1, 3)], "i int, j int, v int")
    assert [r.effect for r in two_way_effects(same, "i", "j", "v").collect()] == [0, 0]
    assert two_way_effects(same.limit(0), "i", "j", "v").count() == 0


def test_leniency_counts_each_decoded_evaluation_of_the_cycle_once(spark):
    plan = {"data_inicio": ts(2025, 1, 1), "data_fim": ts(2025, 6, 30)}
    grades = [(1, 5), (2, 3), (3, 1)]
    evaluations = [(1, 1, 1, 7), (1, 1, 1, 7), (2, 2, 2, 7), (3, 1, 3, 8), (4, 2, 2, 8), (5, 2, 2, None), (6, 2, 9, 8), (7, 3, 1, 8), (8, 4, 1, 9)]
    t = snapshot(
        spark,
        planos_trabalhos=[{"id": 1, "unidade_id": 1, **plan}, {"id": 2, **plan}, {"id": 3, "deleted_at": ts(2025, 2, 1), **plan},
                          {"id": 4, "data_inicio": ts(2024, 1, 1), "data_fim": ts(2024, 6, 30)}],
        planos_trabalhos_consolidacoes=[{"id": k, "plano_trabalho_id": k} for k in (1, 2, 3, 4)],
        tipos_avaliacoes_notas=[*[{"id": k, "nota": str(v)} for k, v in grades], {"id": 9, "nota": "Outro"}],
        avaliacoes=[{"id": i, "plano_trabalho_consolidacao_id": c, "tipo_avaliacao_nota_id": g, "avaliador_id": e} for i, c, g, e in evaluations])
    mean, effects = solved([(7, 1, 5), (7, None, 3), (8, 1, 1), (8, None, 3)])
    found = {r.avaliador_id: (r.avaliacoes, r.media_notas, r.nota_ajustada) for r in evaluator_leniency(t).collect()}
    assert found == {7: (2, 4, pytest.approx(mean + effects[7])), 8: (2, 2, pytest.approx(mean + effects[8]))}


def test_all_similar_sets_are_found(spark):
    rng = random.Random(3)
    common, rare = [f"c{k}" for k in range(6)], [f"r{k}" for k in range(40)]
    sets = list({frozenset(rng.sample(common, rng.randint(1, 6)) + rng.sample(rare, rng.choice([0, 0, 1, 2, 12]))) for _ in range(500)})
    sets += [s | {"extra"} for s in sets[:80] if s | {"extra"} not in sets]
    found = similar_sets(spark.createDataFrame([(i, list(s)) for i, s in enumerate(sets)], "id long, words array<string>"), 75).collect()
    expected = {(i, j): (len(x & y), len(x | y)) for (i, x), (j, y) in itertools.combinations(enumerate(sets), 2) if 4 * len(x & y) >= 3 * len(x | y)}
    assert len(found) == len(expected) > 50
    assert {tuple(sorted((r.a, r.b))): (r.common, r.either) for r in found} == expected


def test_names_match_whatever_their_case_accents_order_and_punctuation(spark):
    names = ["Gestão de pessoas e folha", "GESTAO, de pessoas; e folha!", "folha e gestão de pessoas", "Gestão de pessoas e folha anual",
             "N.I.", None, " ", "...", "Relatório", "relatorio relatório", "Outra coisa bem diferente", "Gestão de pessoas e folha"]
    t = snapshot(spark, planos_entregas_entregas=[{"id": k, "descricao": n} for k, n in enumerate(names)] + [
        {"id": 99, "descricao": "Relatório", "deleted_at": ts(2025, 1, 1)}])
    plain = {}
    for n in names[:4] + names[8:]:
        bare = "".join(c for c in unicodedata.normalize("NFD", n.lower()) if not unicodedata.combining(c))
        key = " ".join("".join(c if c.isalnum() else " " for c in bare).split())
        plain[key] = plain.get(key, 0) + 1
    expected = set()
    for a, b in itertools.combinations(sorted(plain), 2):
        x, y = set(a.split()), set(b.split())
        if 4 * len(x & y) >= 3 * len(x | y):
            expected.add((a, b, len(x & y) / len(x | y), plain[a], plain[b]))
    assert len(expected) == 4
    assert {tuple(r) for r in similar_delivery_names(t).collect()} == expected
