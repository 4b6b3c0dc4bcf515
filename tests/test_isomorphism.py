import random
from collections import defaultdict
from itertools import combinations, permutations

from quadframes.jobs.updates import compare_graphs_modulo_blanks
from quadframes.operators.isomorphism import compare_graphs
from quadframes.plans.lineage import TempTableScope
from quadframes.vocabulary import XSD_STRING
from tests.support import connect_duckdb, quad, quads, rows, write_tables


def ring(prefix, size):
    return {
        (f"_:{prefix}{n}", "x:next", f"_:{prefix}{(n + 1) % size}") for n in range(size)
    }


def make_symmetric_edges(pairs):
    return {
        (f"_:{a}", "x:p", f"_:{b}") for pair in pairs for a, b in permutations(pair)
    }


def blanks(edges):
    return sorted(
        {node for s, _, o in edges for node in (s, o) if node.startswith("_:")}
    )


def relabel_blank_nodes(edges, labels):
    mapping = dict(zip(blanks(edges), labels, strict=True))
    return {(mapping.get(s, s), p, mapping.get(o, o)) for s, p, o in edges}


def shuffle_blank_labels(edges, seed=0):
    size = len(blanks(edges))
    return relabel_blank_nodes(
        edges, [f"_:new{n}" for n in random.Random(seed).sample(range(size), size)]
    )


def is_isomorphic_brute_force(left, right):
    same_size = len(blanks(left)) == len(blanks(right))
    return same_size and any(
        relabel_blank_nodes(left, labels) == right
        for labels in permutations(blanks(right))
    )


def random_graph(rng):
    """Build a graph from two random permutations, so nodes have similar local neighbourhoods."""
    return {
        (f"_:{a}", p, f"_:{b}")
        for p in rng.choices(["x:p", "x:q"], k=2)
        for a, b in enumerate(rng.sample(range(4), 4))
    }


PRISM = make_symmetric_edges(["ab", "bc", "ca", "de", "ef", "fd", "ad", "be", "cf"])
COMPLETE_BIPARTITE_3_3 = make_symmetric_edges(a + b for a in "abc" for b in "def")

# 3-regular but not vertex-transitive: some pairs of nodes are not related by any automorphism.
NON_VERTEX_TRANSITIVE = make_symmetric_edges(
    "ab ac ad bc bd ce df eg eh fg fh gh".split()
)


def cases_to_quads(cases, side):
    return [quad(*edge, g=name) for name, case in cases.items() for edge in case[side]]


def test_graph_comparison_verdicts(spark, tmp_path):
    people = {
        ("_:a", "x:name", "x:Al"),
        ("_:a", "x:age", "x:1"),
        ("_:b", "x:name", "x:Bo"),
        ("_:b", "x:age", "x:2"),
    }
    swapped_ages = {
        (s, p, {"x:1": "x:2", "x:2": "x:1"}.get(o, o)) for s, p, o in people
    }
    star = {("_:hub", "x:p", f"_:leaf{n}") for n in range(40)}
    clique = make_symmetric_edges(combinations(range(20), 2))
    cases = {
        "new": (set(), people, "new"),
        "same": (people, people, "identical"),
        "people": (people, shuffle_blank_labels(people), "relabelled"),
        "swapped": (people, swapped_ages, "changed"),
        "ground": (
            people | {("x:a", "x:p", "x:b")},
            people | {("x:a", "x:p", "x:c")},
            "changed",
        ),
        "literal": (
            {("_:a", "x:p", "_:a", XSD_STRING)},
            {("_:b", "x:p", "_:b", XSD_STRING)},
            "changed",
        ),
        "star": (star, shuffle_blank_labels(star), "relabelled"),
        "rings": (ring("a", 3) | ring("b", 3), ring("c", 6), "changed"),
        "regular": (PRISM, COMPLETE_BIPARTITE_3_3, "changed"),
        "prism": (PRISM, shuffle_blank_labels(PRISM), "relabelled"),
        "clique": (clique, shuffle_blank_labels(clique), "relabelled"),
        "lopsided": (
            NON_VERTEX_TRANSITIVE,
            shuffle_blank_labels(NON_VERTEX_TRANSITIVE, 3),
            "relabelled",
        ),
    }
    rng = random.Random(1)
    for n in range(40):
        left = random_graph(rng)
        right = shuffle_blank_labels(random_graph(rng) if n % 2 else left, n)
        cases[f"random{n}"] = (
            left,
            right,
            "relabelled" if is_isomorphic_brute_force(left, right) else "changed",
        )
    input_dir = write_tables(
        tmp_path,
        quads=cases_to_quads(cases, 0) * 2,
        graph_dumps=cases_to_quads(cases, 1) * 2,
    )
    expected = [
        (name, len(left), len(right), verdict)
        for name, (left, right, verdict) in cases.items()
    ]
    assert sorted(rows(compare_graphs_modulo_blanks(spark, input_dir))) == sorted(
        expected
    )


def backtrack(left, right, mapping):
    """Return whether a partial blank node mapping extends to map all of `left` into `right`."""
    if not left:
        return True
    s, p, o, dt, lang = left[0]
    for candidate in (row for row in right if (row[1], *row[3:]) == (p, dt, lang)):
        extended, term_pairs = dict(mapping), [
            (s, candidate[0], True),
            (o, candidate[2], not dt),
        ]
        is_consistent = all(
            (
                extended.setdefault(a, b) == b and b[:2] == "_:"
                if is_resource and a[:2] == "_:"
                else a == b
            )
            for a, b, is_resource in term_pairs
        )
        if (
            is_consistent
            and len(set(extended.values())) == len(extended)
            and backtrack(left[1:], right, extended)
        ):
            return True
    return False


def test_dump_verdicts_match_backtracking_reference(spark, data):
    stored_graphs = defaultdict(set)
    dumped_graphs = defaultdict(set)
    for graphs, table in [(stored_graphs, "quads"), (dumped_graphs, "graph_dumps")]:
        for row in connect_duckdb(data / "sf0.1").sql(f"FROM {table}").fetchall():
            graphs[row[5]].add(row[:5])

    def get_expected_verdict(left, right):
        if not left or left == right:
            return "identical" if left else "new"
        blank_statements = sorted(
            (
                statement
                for statement in left
                if "_:" in (statement[0][:2], statement[2][:2])
            ),
            key=str,
            reverse=True,
        )
        is_isomorphic = (
            len(left) == len(right)
            and left - set(blank_statements) <= right
            and backtrack(blank_statements, right, {})
        )
        return "relabelled" if is_isomorphic else "changed"

    result_df = compare_graphs_modulo_blanks(spark, str(data / "sf0.1")).select(
        "g", "verdict"
    )
    expected = {
        graph: get_expected_verdict(stored_graphs[graph], dumped)
        for graph, dumped in dumped_graphs.items()
    }
    assert dict(rows(result_df)) == expected and len(set(expected.values())) == 4


def test_long_uniform_paths_and_cycles_converge_in_few_iterations(monkeypatch):
    def mark_node(edges, node):
        return edges | {(f"_:{node}", "x:mark", "x:here")}

    path = {(f"_:{n}", "x:next", f"_:{n + 1}") for n in range(1000)}
    comb_graph = path | {(f"_:{n}", "x:item", f"_:item{n}") for n in range(1000)}
    undirected_path = make_symmetric_edges((n, n + 1) for n in range(1000))
    marked_cycle = mark_node(ring("", 1000), 0)
    cases = {
        "path": (path, shuffle_blank_labels(path), "relabelled"),
        "comb": (
            mark_node(comb_graph, 400),
            shuffle_blank_labels(mark_node(comb_graph, 401)),
            "changed",
        ),
        "mirrored": (
            mark_node(undirected_path, 400),
            shuffle_blank_labels(mark_node(undirected_path, 600)),
            "relabelled",
        ),
        "ring": (ring("a", 1000), shuffle_blank_labels(ring("a", 1000)), "relabelled"),
        "turned": (
            mark_node(marked_cycle, 300),
            mark_node(marked_cycle, 700),
            "relabelled",
        ),
        "moved": (
            mark_node(marked_cycle, 300),
            mark_node(marked_cycle, 301),
            "changed",
        ),
        "rings": (ring("a", 500) | ring("b", 500), ring("c", 1000), "changed"),
    }
    save_calls = []
    original_save = TempTableScope.save
    monkeypatch.setattr(
        TempTableScope,
        "save",
        lambda *args: save_calls.append(1) or original_save(*args),
    )
    result_df = compare_graphs(
        quads(*cases_to_quads(cases, 0)), quads(*cases_to_quads(cases, 1))
    )
    assert dict(rows(result_df["g", "verdict"])) == {
        name: case[2] for name, case in cases.items()
    }
    assert len(save_calls) < 60
