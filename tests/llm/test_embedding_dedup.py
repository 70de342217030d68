"""Near-duplicate vectors against all cosines."""

import numpy as np

from tickframe.llm.embedding_dedup import encode, near_vectors, rotation

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def brute_force(rows, threshold=0.93):
    good = {
        i: (label, np.array(v, float))
        for i, v, label, _ in rows
        if v and label is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)
    }
    links = {i: set() for i, *_ in rows}
    for a, (la, x) in good.items():
        for b, (lb, y) in good.items():
            if a != b and la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= threshold:
                links[a].add(b)
    out = {}
    for i in sorted(links):
        if i not in out:
            todo, seen = [i], {i}
            while todo:
                for j in links[todo.pop()] - seen:
                    seen.add(j)
                    todo.append(j)
            out |= {j: min(seen) for j in seen}
    return {i: (len(links[i]), out[i], out[i] == i) for i in links}


def test_equals_all_cosines(spark):
    rng = np.random.default_rng(1)
    rows = []
    for _ in range(60):
        center = rng.normal(size=32)
        for _ in range(rng.integers(1, 12)):
            v = center + rng.normal(size=32) * rng.uniform(0, 0.45)
            rows.append((v * rng.uniform(0.1, 9)).astype(np.float32).tolist())
    rows += [rows[3]] * 4 + [[0.0] * 32, [float("nan")] * 32, [float("inf")] + [1.0] * 31, None, [], [1.0, None], [1.0, 2.0], [2.0, 4.0]]
    rows = [(i * 2, v, None if i % 50 == 7 else i % 2 if i < 40 else 1, "x") for i, v in enumerate(rows)]
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == brute_force(rows)


def test_large_groups_are_compared_in_blocks(spark):
    rng = np.random.default_rng(2)
    center = rng.normal(size=16)
    rows = [(i, (center + 0.05 * rng.normal(size=16)).tolist(), 1, None) for i in range(2500)]
    rows += [(i, rng.normal(size=16).tolist(), 1, None) for i in range(2500, 3000)]
    got = near_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas().set_index("vec_id").sort_index()
    x = np.array([v for _, v, *_ in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.93).sum(1) - 1
    assert (got.n_links.to_numpy() <= expected).all()
    assert got.n_links.sum() >= 0.999 * expected.sum()
    assert (got.component_id[:2500] == 0).all()


def test_estimates_are_unbiased():
    rng = np.random.default_rng(3)
    x, y = rng.normal(size=(2, 4000, 64))
    y = x + y * rng.uniform(0.2, 3, size=(4000, 1))
    x, y = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (x, y))
    signs, factor = encode(x)
    estimate = ((y @ rotation(64)) * np.where(signs, 1, -1)).sum(1) / 8 / factor
    assert abs((estimate - (x * y).sum(1)).mean()) < 0.005


def test_empty_table(spark):
    assert near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
