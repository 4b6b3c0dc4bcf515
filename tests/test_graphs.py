import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from quadframes.operators import blank_nodes, paths, ranking, reasoning
from quadframes.operators.components import connected_components
from quadframes.operators.updates import apply_update
from quadframes.vocabulary import OWL_SAME_AS, RDF_FIRST, RDF_NIL, RDF_REST, XSD_STRING
from tests.support import collect_multiset, make_df, quad, quads, rows


def make_edges_df(edges):
    return make_df("source string, target string", edges)


def random_edges(num_nodes, num_samples, seed):
    rng = random.Random(seed)
    return sorted(
        {
            (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
            for _ in range(num_samples)
        }
    )


def chain(prefix, length):
    return [(f"{prefix}{n}", f"{prefix}{n + 1}") for n in range(length)]


def shortest_path_lengths(edges, start):
    """Return the shortest path length (at least one edge) from `start` to each reachable node."""
    hops, frontier = {}, {start}
    for depth in range(1, len(edges) + 1):
        frontier = {
            target for source, target in edges if source in frontier
        } - hops.keys()
        hops |= dict.fromkeys(frontier, depth)
    return hops


def test_transitive_closure_finds_shortest_paths_and_cycles():
    edges = random_edges(12, 16, 1) + chain("c", 17) + [("loop", "loop")]
    expected = {
        (s, node, hops)
        for s, _ in edges
        for node, hops in shortest_path_lengths(edges, s).items()
    }
    assert collect_multiset(
        paths.transitive_closure(make_edges_df(edges * 2))
    ) == Counter(expected)


def test_distances_on_chain_longer_than_iteration_count(monkeypatch):
    monkeypatch.setattr(paths, "PASSES_BEFORE_SHORTCUTS", 2)
    edges = (
        random_edges(15, 35, 2)
        + chain("c", 300)
        + [("c300", "n0"), ("c100", "c290"), ("n0", "c0")]
    )
    bidirectional_edges = [*chain("t", 200), ("t200", "c5")]
    edges += [
        *bidirectional_edges,
        *((b, a) for a, b in bidirectional_edges),
        ("t100", "t100"),
    ]
    hops = shortest_path_lengths([(b, a) for a, b in edges], "n0") | {"n0": 0}
    expected = {
        (
            node,
            distance,
            min(
                (b for a, b in edges if a == node and hops.get(b) == distance - 1),
                default=None,
            ),
        )
        for node, distance in hops.items()
    }
    assert collect_multiset(paths.distances_to(make_edges_df(edges), "n0")) == Counter(
        expected
    )


def test_empty_graphs():
    empty_df = make_edges_df([])
    assert rows(paths.distances_to(empty_df, "x")) == [("x", 0, None)]
    for operator in (paths.transitive_closure, connected_components, ranking.page_rank):
        assert rows(operator(empty_df)) == []


def test_directed_triangles_are_found_once_per_direction():
    edges = set(random_edges(8, 45, 3))
    expected = [
        (a, b, c)
        for a, b, c in permutations({a for a, _ in edges}, 3)
        if a < min(b, c) and {(a, b), (b, c), (c, a)} <= edges
    ]
    assert collect_multiset(
        paths.find_directed_triangles(make_edges_df(edges))
    ) == Counter(expected)


def test_connected_components_spanning_multiple_partitions(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    edges = (
        chain("a", 400)
        + chain("b", 3)
        + [("h", f"h{n}") for n in range(200)]
        + [("z", "z")]
    )
    groups = defaultdict(list)
    for node, component in rows(
        connected_components(make_edges_df(edges), edges_per_task=50)
    ):
        groups[component].append(node[0])
    assert sorted("".join(group) for group in groups.values()) == [
        "a" * 401,
        "b" * 4,
        "h" * 201,
    ]


def test_page_rank_matches_reference_when_high_degree_nodes_are_split(monkeypatch):
    monkeypatch.setattr(ranking, "EDGES_PER_LANE", 3)
    edges = (
        random_edges(10, 18, 4)
        + [("n1", f"leaf{n}") for n in range(20)]
        + [("root", "n1")]
    )
    nodes = {node for edge in edges for node in edge}
    out_degree = Counter(a for a, _ in edges)
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(4):
        dangling_share = sum(
            ranks[node] for node in nodes if not out_degree[node]
        ) / len(nodes)
        ranks = {
            node: 0.15 / len(nodes)
            + 0.85
            * (
                dangling_share
                + sum(ranks[a] / out_degree[a] for a, b in edges if b == node)
            )
            for node in nodes
        }
    assert dict(
        rows(ranking.page_rank(make_edges_df(edges), iterations=4))
    ) == pytest.approx(ranks)


def linked_list(prefix, length, end=RDF_NIL):
    nodes = [f"_:{prefix}{n}" for n in range(length)]
    members = [quad(node, RDF_FIRST, f"x:{n % 3}") for n, node in enumerate(nodes)]
    return members + [
        quad(a, RDF_REST, b) for a, b in zip(nodes, [*nodes[1:], end], strict=True)
    ]


def test_traverse_lists_flattens_valid_lists_and_reports_malformed_lists():
    store = [
        *linked_list("long", 70) * 2,
        *linked_list("sharing", 1, end="_:long68"),
        *linked_list("cut", 3, end="_:nowhere"),
        *linked_list("loop", 9, end="_:loop2"),
        *linked_list("self", 1, end="_:self0"),
        *linked_list("fork", 4),
        quad("_:fork2", RDF_FIRST, "x:other"),
        quad("_:text0", RDF_FIRST, "x:0"),
        quad("_:text0", RDF_REST, RDF_NIL, XSD_STRING),
    ]
    expected_errors = {
        "cut": "cut",
        "text": "cut",
        "absent": "cut",
        "fork": "forked",
        "loop": "looping",
        "self": "looping",
    }
    heads = [f"_:{name}0" for name in ("long", "sharing", *expected_errors)] + [RDF_NIL]
    members_df, malformed_df = blank_nodes.traverse_lists(
        quads(*store), make_df("head string", zip(heads))
    )
    expected = [("_:long0", n, f"x:{n % 3}") for n in range(70)]
    expected += [
        ("_:sharing0", 0, "x:0"),
        ("_:sharing0", 1, "x:2"),
        ("_:sharing0", 2, "x:0"),
    ]
    assert sorted(rows(members_df.select("head", "position", "o"))) == expected
    assert dict(rows(malformed_df)) == {
        f"_:{name}0": error for name, error in expected_errors.items()
    }


def test_describe_traverses_only_blank_nodes():
    shared_quads = [
        *linked_list("ring", 100, end="_:ring0"),
        quad("_:ring50", "x:p", "_:leaf"),
        quad("_:leaf", "x:p", "x:b"),
    ]
    quads_by_root = {
        "x:a": [
            quad("x:a", "x:p", "_:ring7"),
            quad("x:a", "x:p", "_:hidden", XSD_STRING),
        ],
        "x:b": [quad("x:b", "x:p", "_:ring0")],
    }
    store_df = quads(
        *shared_quads,
        *quads_by_root["x:a"],
        *quads_by_root["x:b"],
        ("_:hidden", "x:p", "x:o"),
    )
    result_df = blank_nodes.describe(
        store_df, make_df("root string", zip(["x:a", "x:a", "x:b", "x:none"]))
    )
    assert collect_multiset(result_df) == Counter(
        (root, *statement[:5])
        for root in quads_by_root
        for statement in quads_by_root[root] + shared_quads
    )


def test_same_as_resources_merge_into_smallest_iri():
    same_as_quads = [
        quad("_:a", OWL_SAME_AS, "x:2"),
        quad("x:1", OWL_SAME_AS, "x:2"),
        quad("_:z", OWL_SAME_AS, "_:y"),
    ]
    facts = [
        quad("_:a", "x:p", "x:2"),
        quad("x:2", "x:p", "x:1"),
        quad("_:z", OWL_SAME_AS, "x:2", XSD_STRING),
    ]
    store_df = quads(*same_as_quads, *facts)
    update = reasoning.build_merge_resources_update(
        store_df, reasoning.resolve_canonical_iris(store_df)
    )
    merged_df = apply_update(store_df, update).drop("is_new")
    assert sorted(rows(merged_df)) == [
        quad("_:y", OWL_SAME_AS, "x:2", XSD_STRING),
        quad("x:1", "x:p", "x:1"),
    ]
