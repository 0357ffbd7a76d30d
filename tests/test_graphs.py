import numpy as np
import pandas as pd

from encore.operators.graph import connected_components, pagerank


def _components_brute(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def _pagerank_brute(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    pr = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = pr[out == 0].sum()
        spread = np.divide(m, out, out=np.zeros_like(m), where=out > 0) @ pr
        new = (1 - d) / n + d * (spread + dangling / n)
        if np.abs(new - pr).sum() < 1e-14:
            break
        pr = new
    return dict(zip(nodes, new))


def test_components_on_small_graph(spark):
    # Made-up chain, star and isolated nodes.
    edges = [(5, 4), (4, 3), (3, 2), (2, 1), (10, 11), (12, 10), (20, 20)]
    nodes = sorted({x for e in edges for x in e} | {30})
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node long"),
                               spark.createDataFrame([e for e in edges if e[0] != e[1]],
                                                     "src long, dst long")).toPandas()
    want = _components_brute(nodes, edges)
    assert {r.node: r.label for r in got.itertuples()} == {k: v[0] for k, v in want.items()}


def test_pagerank_with_dangling_nodes(spark):
    # Made-up weighted graph with a dangling node (c).
    edges = [("a", "b", 2.0), ("b", "a", 1.0), ("b", "c", 3.0), ("d", "a", 1.0)]
    got = pagerank(spark.createDataFrame(edges, "src string, dst string, weight double")).toPandas()
    want = _pagerank_brute(edges)
    assert max(abs(r.rank - want[r.node]) for r in got.itertuples()) < 1e-9
    assert pd.Series(got["rank"]).sum() == pytest_approx(1.0)


def pytest_approx(x):
    import pytest
    return pytest.approx(x, abs=1e-9)
