import random

from factvintage.operators.graphs import connected_components, resolve_chains
from tests.builders import make_df, sort_tuples, collect_tuples


def test_resolve_chains_finds_terminal_nodes_and_detects_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    cycle_with_tail = [(1000, 1001), (1001, 1002), (1002, 1000), (1003, 1000)]
    null_terminated = [(2000, None), (2001, 2000)]
    result_df = resolve_chains(
        make_df(
            spark, "node int, target int", chain + cycle_with_tail + null_terminated
        )
    )
    assert collect_tuples(result_df) == [
        *((node, 300, 300 - node) for node, _ in chain),
        *((node, None, None) for node, _ in cycle_with_tail),
        (2000, 2000, 0),
        (2001, 2000, 1),
    ]


def test_connected_components_match_python_reference(spark):
    rng = random.Random(2)
    path = rng.sample(range(1000, 1100), 100)
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(130)]
    edges += [
        *zip(path, path[1:]),
        *((599, leaf) for leaf in range(500, 560)),
        (7000, 7000),
    ]
    component_by_node = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]
    result_df = connected_components(
        make_df(spark, "a int, b int", edges * 2 + [(1, None)]), "a", "b"
    )
    assert collect_tuples(result_df) == sort_tuples(expected)


def test_empty_graphs(spark):
    assert resolve_chains(make_df(spark, "node int, target int", [])).isEmpty()
    assert connected_components(make_df(spark, "a int, b int", []), "a", "b").isEmpty()
