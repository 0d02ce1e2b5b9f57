"""Pairs of names are judged where they are joined, so that they are never shuffled."""

from frota.functions.name_search import NameSearch
from frota.operators import clusters


def plan(capsys, df):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_similarity_of_all_sources_is_scored_in_place(spark, capsys):
    names = spark.createDataFrame([("fipe", "FIAT", "UNO"), ("susep", "FIAT", "PALIO")], "fonte string, marca_norm string, modelo_chave string")
    text = plan(capsys, clusters.scored_names(names))
    assert "Exchange" not in text[:text.index("ArrowEvalPython")]


def test_clusters_score_few_pairs(spark):
    # Made-up names without shared words: bounds leave few pairs to be scored.
    names = ["".join(chr(65 + (n * k) % 26) for k in (1, 3, 5, 7, 9, 11)) + str(n) for n in range(80)]
    possible = sum(int((most >= 85).sum()) for _, most, _ in NameSearch(names)._bounds(names))
    assert possible < len(names) ** 2 / 10
    nodes = spark.createDataFrame([("FIAT", n) for n in names], "marca_norm string, modelo_chave string")
    assert clusters.name_clusters(nodes).count() == 80
