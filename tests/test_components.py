"""Connected components, on graphs that the tests build."""

import random

from touchline.operators.components import connected_components


def grouped(spark, edges, kind="bigint"):
    df = spark.createDataFrame(edges, f"a {kind}, b {kind}")
    return {r.node: r.component for r in connected_components(df).collect()}


def by_search(edges):
    near = {}
    for a, b in edges:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        todo = [start] if start not in found else []
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo.extend(near[node])
    return found


def test_a_long_chain_is_one_component(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    assert set(grouped(spark, list(zip(order, order[1:]))).values()) == {0}


def test_random_graphs_equal_a_plain_search(spark):
    rng = random.Random(1)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    edges += [(7, x) for x in range(900, 960)] + [(None, 3), (3, None), (5, 5)] + edges[:9]
    assert grouped(spark, edges) == by_search(edges)


def test_no_edges_and_text_nodes(spark):
    assert grouped(spark, []) == {}
    assert grouped(spark, [("b", "a"), ("c", "b")], "string") == {"a": "a", "b": "a", "c": "a"}
