"""Graph queries against plain-Python graph algorithms."""

from collections import defaultdict, deque

import numpy as np
import pytest

import brute
from aerolake.operators.graph import weighted_pagerank
from aerolake.plans import network
from aerolake.sources.tables import Tables


def test_travel_groups_match_union_find(spark, sf001):
    rows = [r.asDict() for r in Tables(spark, sf001).booking_lines.collect()]
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, _, _, doc in brute.valid_events(rows):
        ucis = [p.get("uci") for p in brute.record(doc).get("passengersList") or [] if p and p.get("uci")]
        for u in ucis:
            parent.setdefault(u, u)
        for u in ucis[1:]:
            a, b = find(ucis[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    expected = {u: (min(m), len(m)) for m in members.values() for u in m}
    got = {r.uci: (r.group_id, r.group_size) for r in network.passenger_travel_groups(spark, sf001).collect()}
    assert got == expected


def test_reachability_matches_bfs(spark, sf001):
    flights = Tables(spark, sf001).flights.collect()
    adj = defaultdict(set)
    for f in flights:
        if f.originAirport and f.destinationAirport:
            adj[f.originAirport].add(f.destinationAirport)
    starts = {f.originAirport for f in flights if f.originCountry == "Netherlands" and f.originAirport}
    dist = {s: 0 for s in starts}
    queue = deque(starts)
    while queue:
        a = queue.popleft()
        if dist[a] == 3:
            continue
        for b in adj[a]:
            if b not in dist:
                dist[b] = dist[a] + 1
                queue.append(b)
    got = {r.airport: r.min_legs for r in network.airport_reachability(spark, sf001).collect()}
    assert got == dist


def test_airport_rank_solves_the_pagerank_equation(spark, sf001):
    flights = Tables(spark, sf001).flights.collect()
    w = defaultdict(float)
    for f in flights:
        o, d = f.originAirport, f.destinationAirport
        if o and d and o != d:
            w[(o, d)] += 1
    nodes = sorted({a for e in w for a in e})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = defaultdict(float)
    for (u, v), x in w.items():
        out[u] += x
    for (u, v), x in w.items():
        m[idx[v], idx[u]] += x / out[u]
    dangling = np.array([1.0 if a not in out else 0.0 for a in nodes])
    d = 0.85
    a = np.eye(n) - d * m - d * np.outer(np.ones(n), dangling) / n
    exact = np.linalg.solve(a, np.full(n, (1 - d) / n))
    got = {r.airport: r.rank for r in network.airport_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for a_, i in idx.items():
        assert abs(got[a_] - exact[i]) <= 1e-9 * exact[i]


def test_ranks_that_do_not_settle_are_an_error(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 2.0)], "src string, dst string, weight double")
    with pytest.raises(RuntimeError, match="did not converge"):
        weighted_pagerank(edges, max_rounds=2)
