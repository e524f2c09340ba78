import numpy as np

from terracell.llm.neighbours import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, node string"


def test_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for label in (0, 1, None):
        for centre in rng.normal(size=(40, 16)):
            for _ in range(rng.integers(1, 6) if label else 1):
                rows.append(((centre + rng.normal(size=16) * 0.12).astype("f4").tolist(), label))
    hot = rng.normal(size=16)
    rows += [((hot + rng.normal(size=16) * 0.1).astype("f4").tolist(), 1) for _ in range(150)] + [(rows[50][0], 1)] * 30
    rows += [([0.0] * 16, 1), (None, 1), ([float("nan")] * 16, 1), ([None] + [1.0] * 15, 1), ([float("inf")] * 16, 1), ([], 1)]
    rows = [(i * 3, *r, "x") for i, r in enumerate(rows)]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    ids = [r[0] for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    unit = np.array([rows[i // 3][1] for i in ids], dtype="f8")
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    labels = np.array([rows[i // 3][2] for i in ids])
    link = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    component = np.array(ids)
    while (new := np.array([component[row].min() for row in link])).tolist() != component.tolist():
        component = new
    expected = {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, link.sum(axis=1), component)}
    for i, r in found.items():
        assert (r.n_links, r.component_id) == expected.get(i, (0, i)) and r.kept == (r.component_id == i)


def test_pairs_in_thousands_of_small_labels(spark):
    rng = np.random.default_rng(7)
    unit = lambda v: v / np.linalg.norm(v)
    rows, pairs = [(i, unit(rng.normal(size=32)), i % 1000) for i in range(6_000)], {}
    for i in range(0, 6_000, 200):  # a second vector of the same label at cosine 0.935
        beside = rng.normal(size=32)
        beside = unit(beside - (beside @ rows[i][1]) * rows[i][1])
        pairs[i] = 20_000 + i
        rows.append((20_000 + i, 0.935 * rows[i][1] + np.sqrt(1 - 0.935 ** 2) * beside, rows[i][2]))
    df = spark.createDataFrame([(i, v.tolist(), label, "x") for i, v, label in rows], SCHEMA)
    found = near_duplicate_vectors(df).where("n_links > 0").collect()
    assert {(r.vec_id, r.component_id) for r in found} == {(i, i) for i in pairs} | {(j, i) for i, j in pairs.items()}


def test_no_rows(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
