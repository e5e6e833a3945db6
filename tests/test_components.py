"""Connected components against a brute-force union-find on a made-up graph."""

from __future__ import annotations

from snapload.operators.graph import connected_components


def _union_find(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    groups = {}
    for g, n in links:
        groups.setdefault(g, []).append(n)
    for members in groups.values():
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = {}
    for n in nodes:
        root = find(n)
        comp.setdefault(root, []).append(n)
    return {n: min(ms) for ms in comp.values() for n in ms}


def test_components_match_union_find(spark):
    # Made-up graph: a chain of 120 nodes linked pair by pair (many rounds of
    # propagation), one hot group holding 300 nodes, a group with a single
    # member, and an isolated node.
    chain = [f"c{i:04d}" for i in range(120)]
    links = [(f"link{i}", chain[i]) for i in range(119)] + [(f"link{i}", chain[i + 1]) for i in range(119)]
    hot = [f"h{i:04d}" for i in range(300)]
    links += [("hot", n) for n in hot] + [("bridge", hot[-1]), ("bridge", chain[-1])]
    links += [("alone", "s0001")]
    nodes = sorted(set(chain) | set(hot) | {"s0001", "z9999"})
    want = _union_find(nodes, links)

    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    link_df = spark.createDataFrame(links, "group string, node string")
    got = {r["node"]: r["component"] for r in connected_components(spark, node_df, link_df).collect()}
    assert got == want


def test_chain_with_alternating_keys(spark):
    # Made-up chain: the smallest key sits next to the largest, the second smallest next to the second largest, ...
    order = [i // 2 if i % 2 == 0 else 499 - i // 2 for i in range(500)]
    keys = [f"k{i:04d}" for i in order]
    links = [(f"link{i}", k) for i in range(499) for k in keys[i:i + 2]]
    got = connected_components(spark, spark.createDataFrame([(k,) for k in keys], "node string"),
                               spark.createDataFrame(links, "group string, node string")).collect()
    assert len(got) == 500 and {r["component"] for r in got} == {"k0000"}
