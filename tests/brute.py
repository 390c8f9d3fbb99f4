"""Plain-Python answers over small graphs (collected to the test process)."""

from __future__ import annotations

from collections import deque


def components(adj: dict[int, set[int]]) -> dict[int, int]:
    parent = {u: u for u in adj}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, vs in adj.items():
        for v in vs:
            ru, rv = find(u), find(v)
            if ru != rv:
                parent[max(ru, rv)] = min(ru, rv)
    return {u: find(u) for u in adj}


def hops(adj: dict[int, set[int]], a: int, b: int, limit: int = 6):
    if a == b:
        return 0
    if a not in adj or b not in adj:
        return None
    seen = {a: 0}
    queue = deque([a])
    while queue:
        x = queue.popleft()
        if seen[x] >= limit:
            continue
        for y in adj[x]:
            if y not in seen:
                seen[y] = seen[x] + 1
                if y == b:
                    return seen[y]
                queue.append(y)
    return None


def core_numbers(adj: dict[int, set[int]]) -> dict[int, int]:
    degree = {u: len(vs) for u, vs in adj.items()}
    core = {}
    remaining = set(adj)
    k = 0
    while remaining:
        k = max(k, min(degree[u] for u in remaining))
        peel = [u for u in remaining if degree[u] <= k]
        while peel:
            u = peel.pop()
            if u not in remaining:
                continue
            remaining.discard(u)
            core[u] = k
            for v in adj[u]:
                if v in remaining:
                    degree[v] -= 1
                    if degree[v] <= k:
                        peel.append(v)
    return core


def truss_numbers(adj: dict[int, set[int]]) -> dict[tuple[int, int], int]:
    left = {u: set(vs) for u, vs in adj.items()}
    out, k = {}, 2
    while pairs := [(u, v) for u in left for v in left[u] if u < v]:
        weak = [(u, v) for u, v in pairs if len(left[u] & left[v]) <= k - 2]
        for u, v in weak:
            out[u, v] = k
            left[u].discard(v)
            left[v].discard(u)
        k += not weak
    return out


def pairs_within(adj: dict[int, set[int]]) -> list[int]:
    """Number of pairs at most 1, 2, ... hops apart."""
    at = {}
    for a in adj:
        seen, ring, d = {a}, {a}, 0
        while ring := {y for x in ring for y in adj[x]} - seen:
            d += 1
            seen |= ring
            at[d] = at.get(d, 0) + len(ring)
    return [sum(at[i] for i in range(1, d + 1)) // 2 for d in sorted(at)]
