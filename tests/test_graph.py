"""Graph operators on a hand-made credit list and, on the table data,
against brute-force searches written in plain Python."""

from __future__ import annotations

import os
from collections import defaultdict, deque

import numpy as np
import pytest

from quadrant.operators import graph as g
from quadrant.session import IntermediateTables
from quadrant.plans import graph as plans
from quadrant.sources import read_records, read_table

# Hand-made credit records (names and titles are invented for the test).
RECORDS = [
    "Root, A\t\tM0 (2000)  [Lead]  <1>\n\t\t\tM0 (2001)",
    "B\tM0 (2000)  [Extra]\n\t\t\tM0 (2001)\n\t\t\tM1",
    "C\tM1\n\t\t\tM2",
    "D\tM2\n\t\t\tM3",
    "E\tM3\n\t\t\tM4",
    "F\tM4\n\t\t\tM5",
    "Zed\tM5\n\t\t\tM6",
    "de Vries\tM5",
    "Far\tM6",
    "a record with no tab",
    'Solo\t"Show" (1999) {Pilot}',
]


@pytest.fixture()
def memberships(spark):
    records = spark.createDataFrame(list(enumerate(RECORDS)), "record_id long, record string")
    return g.load_memberships(records)


def test_load_and_count(memberships):
    assert memberships.count() == 18
    counts = g.membership_counts(memberships).first()
    assert (counts["n_entities"], counts["n_groups"]) == (10, 9)
    first = memberships.where("record_id = 0").orderBy("line_no").collect()
    assert [(r["line_no"], r["grp"]) for r in first] == [(1, "M0 (2000)"), (2, "M0 (2001)")]


def test_ingest_edge_cases(spark):
    # Invented records: leading newlines, CRLF endings, a blank credit line,
    # a repeated credit, a record with nothing before its tab, two tabs.
    records = spark.createDataFrame([
        (0, "\n\nLead\tT1  [x]\r\n\t\t\t   \r\n\t\t\tT2 (uncredited)\n\t\t\tT1"),
        (1, "\tNo name"),
        (2, "Tabs\t\t\tT3"),
    ], "record_id long, record string")
    rows = sorted((r["record_id"], r["line_no"], r["entity"], r["grp"])
                  for r in g.load_memberships(records).collect())
    assert rows == [(0, 1, "Lead", "T1"), (0, 3, "Lead", "T2 (uncredited)"), (0, 4, "Lead", "T1"),
                    (2, 1, "Tabs", "T3")]
    assert [r["record_id"] for r in g.unusable_records(records).collect()] == [1]


def test_edges_and_searches(memberships):
    edges = g.cooccurrence_edges(memberships)
    assert edges.count() == 18
    dist = {r["entity"]: r["distance"] for r in g.shortest_distances(memberships, "Root, A").collect()}
    assert dist == {"Root, A": 0, "B": 1, "C": 2, "D": 3, "E": 4, "F": 5, "Zed": 6, "de Vries": 6}
    hist = [r["n_entities"] for r in g.distance_histogram(
        g.shortest_distances(memberships, "Root, A")).orderBy("distance").collect()]
    assert hist == [1, 1, 1, 1, 1, 2]
    at6 = g.entities_at_distance(g.shortest_distances(memberships, "Root, A")).orderBy("position").collect()
    assert [(r["position"], r["entity"]) for r in at6] == [(1, "Zed"), (2, "de Vries")]
    rate = g.reach_rate(g.shortest_distances(memberships, "Root, A"), memberships).first()
    assert (rate["n_reached"], rate["n_entities"], rate["basis_points"], rate["percent"]) == (7, 10, 7000, "70.00%")


def test_unknown_source_and_empty_input(spark, memberships):
    dist = g.shortest_distances(memberships, "Nobody").collect()
    assert [(r["entity"], r["distance"]) for r in dist] == [("Nobody", 0)]
    assert [r["n_entities"] for r in g.distance_histogram(g.shortest_distances(memberships, "Nobody")).collect()] == [0] * 6
    empty = memberships.limit(0)
    rate = g.reach_rate(g.shortest_distances(empty, "X"), empty).first()
    assert rate["basis_points"] is None and rate["percent"] is None
    assert g.direct_collaborators(memberships, "Nobody").count() == 0


def test_percent_format(spark):
    dist = spark.createDataFrame([("s", 0)] + [(f"p{i}", 1) for i in range(3)], "entity string, distance int")
    people = spark.createDataFrame([(f"p{i}", "t") for i in range(99)], "entity string, grp string")
    assert g.reach_rate(dist, people).first()["percent"] == "3.03%"


def test_components_pairwise_and_report(spark, memberships, scratch):
    comps = {r["entity"]: (r["component"], r["component_size"])
             for r in g.connected_components(memberships).collect()}
    assert comps["Far"] == ("B", 9) and comps["Solo"] == ("Solo", 1)
    pairs = {(r["a"], r["b"]): r["distance"] for r in g.pairwise_separation(
        memberships, [("Root, A", "Far"), ("Root, A", "Root, A"), ("Root, A", "Solo"), ("Root, A", "Ghost")]).collect()}
    assert pairs == {("Root, A", "Far"): 7, ("Root, A", "Root, A"): 0, ("Root, A", "Solo"): None,
                     ("Root, A", "Ghost"): None}
    report = g.six_degrees_report(memberships, g.shortest_distances(memberships, "Root, A"))
    path = os.path.join(scratch, "report")
    g.write_report(report, path)
    text = "".join(open(os.path.join(path, f)).read() for f in sorted(os.listdir(path)) if f.startswith("part-"))
    assert text == "10\n9\n1\n1\n1\n1\n1\n2\nZed\nde Vries\n"


def test_read_records_round_trip(spark, scratch):
    path = os.path.join(scratch, "credits.list")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n\n".join(RECORDS) + "\n")
    got = [r["value"] for r in read_records(spark, path).collect()]
    assert got[:len(RECORDS) - 1] == RECORDS[:-1]
    assert got[len(RECORDS) - 1].rstrip("\n") == RECORDS[-1]


def _python_graph(rows):
    members = defaultdict(set)
    for entity, grp in rows:
        members[grp].add(entity)
    adj = defaultdict(set)
    people = set()
    for grp, ents in members.items():
        people |= ents
        for a in ents:
            adj[a] |= ents - {a}
    return people, adj


def _bfs(adj, source, limit=None):
    dist = {source: 0}
    todo = deque([source])
    while todo:
        v = todo.popleft()
        if limit is not None and dist[v] >= limit:
            continue
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    return dist


@pytest.fixture(scope="module")
def table_graph(spark, sf_medium):
    m = g.load_memberships(read_table(spark, sf_medium, "credit_records")).cache()
    rows = [(r["entity"], r["grp"]) for r in m.select("entity", "grp").collect()]
    people, adj = _python_graph(rows)
    return m, people, adj


def test_edges_symmetric_and_loop_free(table_graph):
    m, _, adj = table_graph
    edges = {(r["src"], r["dst"]) for r in g.cooccurrence_edges(m).collect()}
    assert all((b, a) in edges and a != b for a, b in edges)
    assert edges == {(a, b) for a in adj for b in adj[a]}


def test_distances_match_python_bfs(table_graph):
    m, _, adj = table_graph
    got = {r["entity"]: r["distance"] for r in g.shortest_distances(m, plans.SOURCE).collect()}
    assert got == _bfs(adj, plans.SOURCE, 6)


def test_search_equals_repeated_expansion_and_merge(spark, table_graph):
    m, _, _ = table_graph
    known = spark.createDataFrame([(plans.SOURCE, 0)], "entity string, distance int")
    for depth in range(3):
        candidates = g.expand_frontier(known, m, depth).select("entity", "distance")
        known = g.merge_distances(known, candidates)
    want = {(r["entity"], r["distance"]) for r in known.collect()}
    got = {(r["entity"], r["distance"]) for r in g.shortest_distances(m, plans.SOURCE, 3).collect()}
    assert got == want


def test_nearest_sources_is_minimum_of_searches(table_graph):
    m, people, adj = table_graph
    other = sorted(people)[5]
    got = {r["entity"]: r["distance"] for r in g.nearest_source_distances(m, [plans.SOURCE, other]).collect()}
    a, b = _bfs(adj, plans.SOURCE, 6), _bfs(adj, other, 6)
    want = {k: min(a.get(k, 99), b.get(k, 99)) for k in set(a) | set(b)}
    assert got == want


def test_components_match_union_find(table_graph):
    m, people, adj = table_graph
    got = {r["entity"]: (r["component"], r["component_size"]) for r in g.connected_components(m).collect()}
    seen: dict[str, str] = {}
    sizes: dict[str, int] = {}
    for p in sorted(people):
        if p in seen:
            continue
        comp = _bfs(adj, p)
        for q in comp:
            seen[q] = p
        sizes[p] = len(comp)
    assert got == {p: (seen[p], sizes[seen[p]]) for p in people}


def test_pairwise_separation_unbounded(table_graph):
    m, people, adj = table_graph
    names = sorted(people)[:3] + ["Missing Person"]
    got = {(r["a"], r["b"]): r["distance"] for r in
           g.pairwise_separation(m, [(plans.SOURCE, n) for n in names]).collect()}
    full = _bfs(adj, plans.SOURCE)
    assert got == {(plans.SOURCE, n): full.get(n) for n in names}


def test_pagerank_matches_dense_solution(spark, sf_small):
    """Ranks agree within 1% with a dense linear solve."""
    m = g.load_memberships(read_table(spark, sf_small, "credit_records"))
    got = {r["entity"]: r["rank"] for r in g.pagerank(m).collect()}
    pairs = [(r["src"], r["dst"]) for r in g.cooccurrence_edges(m).collect()]
    names = sorted({a for a, _ in pairs})
    index = {n: i for i, n in enumerate(names)}
    n = len(names)
    matrix = np.zeros((n, n))
    out_deg = defaultdict(int)
    for a, _ in pairs:
        out_deg[a] += 1
    for a, b in pairs:
        matrix[index[b], index[a]] = 1.0 / out_deg[a]
    exact = np.linalg.solve(np.eye(n) - 0.85 * matrix, np.full(n, 0.15 / n))
    assert set(got) == set(names)
    assert abs(sum(got.values()) - 1.0) < 1e-6
    for name, i in index.items():
        assert abs(got[name] - exact[i]) <= 0.01 * exact[i]


def test_degrees(table_graph):
    m, people, adj = table_graph
    got = {r["entity"]: r["n_collaborators"] for r in g.collaborator_counts(m).collect()}
    assert got == {p: len(adj[p]) for p in people}
    top = g.most_connected(m, 5).orderBy("rank").collect()
    want = sorted(people, key=lambda p: (-len(adj[p]), p.encode("utf-8")))[:5]
    assert [r["entity"] for r in top] == want


def test_average_separation_is_mean_of_sampled_searches(table_graph):
    m, _, adj = table_graph
    row = g.average_separation(m, 4).first()
    sources = [r["entity"] for r in g.sample_entities(m, 4).collect()]
    dists = [d for s in sources for k, d in _bfs(adj, s).items() if k != s]
    assert row["n_pairs"] == len(dists)
    assert abs(row["mean_separation"] - sum(dists) / len(dists)) < 1e-9


def test_distinct_counts_approx_within_five_percent(spark, sf_medium):
    m = g.load_memberships(read_table(spark, sf_medium, "credit_records"))
    exact = g.membership_counts(m).first()
    approx = g.distinct_counts_approx(m).first()
    assert abs(approx["approx_entities"] - exact["n_entities"]) <= 0.05 * exact["n_entities"]
    assert abs(approx["approx_groups"] - exact["n_groups"]) <= 0.05 * exact["n_groups"]


def test_repeat_collaborations_match_python(table_graph):
    m, _, _ = table_graph
    groups: dict[str, set] = defaultdict(set)
    for r in m.select("entity", "grp").distinct().collect():
        groups[r["grp"]].add(r["entity"])
    shared: dict[tuple, int] = defaultdict(int)
    for members in groups.values():
        ordered = sorted(members, key=lambda x: x.encode("utf-8"))
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                shared[(a, b)] += 1
    want = {k: v for k, v in shared.items() if v >= 2}
    got = {(r["a"], r["b"]): r["n_shared"] for r in g.repeat_collaborations(m, 2).collect()}
    assert got == want


def test_collaborator_distribution_sums_to_people(table_graph):
    m, people, adj = table_graph
    dist = {r["n_collaborators"]: r["n_entities"] for r in
            g.collaborator_count_distribution(m).collect()}
    want: dict[int, int] = defaultdict(int)
    for p in people:
        want[len(adj[p])] += 1
    assert dist == dict(want)
    assert sum(dist.values()) == len(people)


def test_search_removes_its_intermediate_tables(spark, memberships):
    from quadrant.session import checkpoint_root
    root = checkpoint_root(spark)

    def steps():
        return {p for p in os.listdir(root) if p.startswith("quadrant-step-")}

    before = steps()
    dist = g.shortest_distances(memberships, "Root, A")
    after = steps()
    assert len(after - before) == 1
    assert dist.count() == 8


def test_one_title_with_a_third_of_all_credits(spark):
    """Made-up credits: a large title, and small ones that some people share too."""
    rows = [(f"p{k}", "large") for k in range(1500)]
    rows += [(f"p{k}", f"small{(k * j) % 997}") for k in range(1500) for j in (1, 2)]
    m = spark.createDataFrame(rows, "entity string, grp string")
    casts: dict[str, set] = defaultdict(set)
    for entity, grp in rows:
        casts[grp].add(entity)
    known = {f"p{k}": set().union(*(casts[grp] for e, grp in ((f"p{k}", t) for t in
             ("large", f"small{k % 997}", f"small{2 * k % 997}")))) - {f"p{k}"} for k in range(1500)}
    assert {r["entity"]: r["n_collaborators"] for r in g.collaborator_counts(m).collect()} == {
        k: len(v) for k, v in known.items()}


def test_unconverged_ranks_raise(memberships):
    with pytest.raises(RuntimeError):
        g.pagerank(memberships, tol=1e-12, max_iter=3)


def test_jobs_run_side_by_side(spark, memberships):
    from concurrent.futures import ThreadPoolExecutor

    jobs = [lambda: g.shortest_distances(memberships, "Root, A").count(),
            lambda: g.connected_components(memberships).select("component").distinct().count(),
            lambda: g.pagerank(memberships).count(), lambda: g.shortest_distances(memberships, "Far").count()]
    alone = [job() for job in jobs]
    with ThreadPoolExecutor(4) as pool:
        assert [f.result() for f in [pool.submit(job) for job in jobs]] == alone


def test_person_on_ten_thousand_titles(spark):
    """Shared titles of somebody with very many of them, without all pairs of those."""
    rows = [("Busy", f"t{k}") for k in range(10_000)] + [(f"p{k % 50}", f"t{k}") for k in range(0, 10_000, 100)]
    rows += [("p1", "own"), ("p2", "own"), ("p1", "other"), ("p2", "other")]
    m = spark.createDataFrame(rows, "entity string, grp string")
    titles = {}
    for entity, grp in rows:
        titles.setdefault(entity, set()).add(grp)
    wanted = {(a, b, len(titles[a] & titles[b])) for a in titles for b in titles if a != b and len(titles[a] & titles[b]) > 1}
    assert {tuple(row) for row in g.shared_titles(m).collect()} == wanted


def test_hops_move_only_the_frontier(spark):
    """The memberships lie in buckets, so joins on a person or title don't shuffle them."""
    m = spark.createDataFrame([(f"p{k % 97}", f"t{k % 89}") for k in range(500)], "entity string, grp string")
    with IntermediateTables(spark) as tables:
        credits = g.Credits.written(m, tables)
        frontier = spark.range(5).selectExpr("concat('p', id) AS entity")
        hop = frontier.hint("merge").join(credits.by_entity, "entity").select("grp").distinct()
        plan = hop.hint("merge").join(credits.by_grp, "grp")._jdf.queryExecution().executedPlan().toString()
    exchanged = [part for part in plan.split("Exchange hashpartitioning")[1:]]
    assert len(exchanged) == 2 and plan.count("Bucketed: true") == 2


def test_shared_titles_among_large_casts(spark):
    """Made-up credits: pairs that share two large titles, or a large and a small one."""
    rows = [(f"p{k}", title) for k in range(60) for title, holds in (
        ("large", k < 40), ("larger", k >= 20), ("largest", k % 3 > 0), (f"small{k % 25}", True), (f"own{k}", True)) if holds]
    m = spark.createDataFrame(rows, "entity string, grp string")
    titles = defaultdict(set)
    for entity, grp in rows:
        titles[entity].add(grp)
    wanted = {(a, b, len(titles[a] & titles[b])) for a in titles for b in titles if a != b and len(titles[a] & titles[b]) > 1}
    assert {tuple(row) for row in g.shared_titles(m).collect()} == wanted
