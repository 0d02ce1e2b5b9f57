"""Safer alternatives against a comparison of all vehicles with each other."""

import random

from frota.plans import alternatives

COLUMNS = "chave_join string, ano_modelo long, combustivel string, valor_fipe double, indice_roubo_pct double"


def last(v, descending=False):
    """Orders nulls last."""
    return (v is None, (-v if descending else v) if v is not None else 0)


def compare_all(rows, band_pct, k):
    versions = {}
    for key, year, fuel, price, index in rows:
        if key is not None and index is not None:
            versions.setdefault((key, year, fuel), []).append((price, index))
    versions = [(*v, sum(p for p, _ in x) / len(x), x[0][1]) for v, x in versions.items()]
    out = []
    for a in versions:
        models = {}
        for b in versions:
            if b[0] != a[0] and b[4] < a[4] and abs(b[3] - a[3]) <= a[3] * band_pct / 100:
                order = (abs(b[3] - a[3]), last(b[1], True), (b[2] is None, b[2] or ""))
                if b[0] not in models or order < models[b[0]][0]:
                    models[b[0]] = order, b
        best = sorted((b[4], b[0], b) for _, b in models.values())[:k]
        out += [(*a[:3], i, a[3], a[4], *b) for i, (_, _, b) in enumerate(best, 1)]
    return out


def made_up(rng, n, prices):
    index = {f"m{i}": rng.choice([None, 0.0, *(rng.randrange(40) / 8 for _ in range(6))]) for i in range(n // 4 + 1)}
    keys = [rng.choice([*index, "m0", "m0"]) for _ in range(n)]
    return [(key, rng.choice([None, 2020, 2021, 32000]), rng.choice([None, "Flex", "Gasolina"]), rng.choice(prices), index[key]) for key in keys]


def test_matches_comparison_of_all(spark):
    rng = random.Random(6)
    for n, prices, band, k in ((250, [round(rng.uniform(900, 2500), 2) for _ in range(90)], 10, 5),
                               (250, [1000.0, 1100.0, 1210.0, 909.0909, 1000.4, 1000.9], 10, 3),
                               (120, [0.0, 0.5, 1.0, 2.0, 3.0, 5e6, 5.4e6], 50, 2)):
        rows = made_up(rng, n, prices) + [(None, 2020, "Flex", 1000.0, 1.0)]
        got = alternatives.safer_alternatives(spark.createDataFrame(rows, COLUMNS), band, k).collect()
        want = compare_all(rows, band, k)
        round_ = lambda rs: sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rs), key=str)
        assert round_(got) == round_(want) and want


def test_pairs_grow_with_the_number_of_vehicles(spark):
    """All of these cost nearly the same, so comparing all would make a million pairs."""
    rng = random.Random(7)
    rows = [(f"m{i}", 2020, "Flex", 50_000.0 + i % 100, i / 1000) for i in range(1000)]
    rng.shuffle(rows)
    versions = alternatives.priced_versions(spark.createDataFrame(rows, COLUMNS))
    assert alternatives.met_models(versions, 10.0, 5).count() < 1000 * 5 * 30


def test_few_models_leave_the_comparison(spark):
    """Made-up vehicles: the widest block of each band has enough safe models to rule out most others."""
    rng = random.Random(8)
    rows = [(f"m{i}", 2020, "Flex", 40_000.0 + 20 * i, rng.random()) for i in range(1000)]
    versions = alternatives.priced_versions(spark.createDataFrame(rows, COLUMNS))
    met = alternatives.met_models(versions, 10.0, 5).where("_index < indice_roubo_pct")
    assert met.count() < 1000 * 5 * 4


def test_empty_view(spark):
    assert alternatives.safer_alternatives(spark.createDataFrame([], COLUMNS)).collect() == []
