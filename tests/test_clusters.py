"""Connected components against a walk over all links, on made-up graphs."""

import random

from frota.operators.clusters import connected_components


def components(spark, nodes, links):
    ids = spark.createDataFrame([(n,) for n in nodes], "id long")
    edges = spark.createDataFrame(links, "src long, dst long")
    return {r.id: r.component for r in connected_components(ids, edges).collect()}


def test_a_long_chain_is_one_component(spark):
    order = random.Random(1).sample(range(300), 300)
    got = components(spark, order, list(zip(order, order[1:])))
    assert set(got.values()) == {0} and len(got) == 300


def test_random_links_and_a_star(spark):
    rng = random.Random(2)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(230)] + [(999, n) for n in range(500, 560)] + [(7, 7)]
    nodes = [*range(400), *range(500, 560), 999]
    group = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
        if not changed:
            break
    assert components(spark, nodes, links) == group
