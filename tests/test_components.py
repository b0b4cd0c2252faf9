"""Connected components against a plain search."""

import random

from seqdock.operators.components import connected_components


def plain(edges):
    near, root = {}, {}
    for a, b in edges:
        if a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    for start in sorted(near):
        todo = [start] if start not in root else []
        while todo:
            node = todo.pop()
            if node not in root:
                root[node] = start
                todo += near[node]
    return root


def test_equals_a_plain_search(spark):
    rnd = random.Random(5)
    names = rnd.sample(range(10_000), 10_000)
    edges = [(names[i], names[i + 1]) for i in range(300)]  # a chain
    edges += [(names[400], names[i]) for i in range(401, 700)]  # a star
    edges += [(names[rnd.randrange(700, 1500)], names[rnd.randrange(700, 1500)]) for _ in range(500)]
    edges += [(1, 1), *edges[:9]]
    rnd.shuffle(edges)
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(found) == len({r.node for r in found}) and {r.node: r.root for r in found} == plain(edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
