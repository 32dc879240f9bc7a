"""Vector clusters, toxicity scores and the filter audit, on rows made up here."""

import hashlib
import re
from itertools import permutations

import numpy as np
import pytest

from tidewater.llm import filter_audit, toxicity, vector_clusters

VECTORS = "vec_id long, embedding array<double>, cluster string, id int"


def plain_clusters(vectors, k, rounds):
    """The same clusters by comparing every vector with every centroid."""
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors}
    first = sorted(whole, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:k]
    centroids = [whole[i] for i in first]
    for last in [False] * rounds + [True]:
        nearest = {i: min((int(((v - c) ** 2).sum()), n) for n, c in enumerate(centroids))
                   for i, v in whole.items()}
        if not last:
            for n in range(len(centroids)):
                own = [whole[i] for i, (_, m) in nearest.items() if m == n]
                centroids[n] = sum(own) // len(own) if own else centroids[n]
    return {i: (n, d) for i, (d, n) in nearest.items()}


def test_clusters_equal_comparing_all_centroids(spark):
    rng = np.random.default_rng(1)
    # Coarse components give many ties; some vectors are equal.
    vectors = [(i, (rng.integers(-2, 3, 3) / 4).tolist()) for i in range(300)]
    odd = [(900, None, "", 1), (901, [0.1, None, 0.2], "", 1), (902, [0.1, float("nan"), 0.2], "", 1),
           (903, [0.1, float("inf"), 0.2], "", 1), (904, [0.1], "", 1), (905, [], "", 1)]
    table = spark.createDataFrame([(*v, "x", 0) for v in vectors] + odd, VECTORS)
    got = vector_clusters.cluster_vectors(table, k=12, rounds=3, size=3).collect()
    assert {r.vec_id: (r.cluster, r.distance) for r in got} == plain_clusters(vectors, 12, 3)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    few = vector_clusters.cluster_vectors(table.where("vec_id < 2"), k=12, rounds=3, size=3)
    assert sorted(r.distance for r in few.collect()) == [0, 0]
    assert vector_clusters.cluster_vectors(table.where("vec_id > 899"), size=3).count() == 0


def test_tree_finds_the_nearest_and_the_smaller_of_equals():
    rng = np.random.default_rng(2)
    centroids, vectors = rng.integers(-3, 4, (40, 4)), rng.integers(-4, 5, (500, 4))
    number, distance = vector_clusters.VantagePointTree(centroids).nearest(vectors)
    every = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert number.tolist() == every.argmin(axis=1).tolist()
    assert distance.tolist() == every.min(axis=1).tolist()


def remarks(n, seed):
    """Made-up texts; only an insult and a group together are toxic."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        insult, group = rng.random(2) < 0.5
        words = [f"filler{k}" for k in rng.integers(0, 300, 20)]
        words += ["dunderhead"] * bool(insult) + ["northerners"] * bool(group)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_pairs_of_terms_decide_in_held_out_texts():
    learned, held_out = remarks(1500, 3), remarks(400, 4)
    terms, ends = toxicity.hashed_terms([t for _, t, _ in learned])
    machine = toxicity.fit_machine(terms, ends, np.array([y for *_, y in learned], float))
    scores = machine.score([t for _, t, _ in held_out])
    assert ((scores >= 0.3) == np.array([y for *_, y in held_out], bool)).mean() > 0.97
    assert np.abs(machine.vectors).max() > 0.1


def test_toxicity_of_odd_rows(spark):
    rows = remarks(400, 5)
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _ in rows]
                                 + [(400, None, None), (400, None, None), (401, "", 1.0), (None, "a " * 50_000, 2.0)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(401, None), (None, 1)],
                                   "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    assert len(got) == 404 and all(0 <= r.score <= 1 for r in got)
    empty = {r.score for r in got if r.doc_id in (400, 401)}
    assert len(empty) == 1 and empty.pop() < 0.3
    untaught = toxicity.train_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs.limit(0), untaught).count() == 0
    assert {r.score < 0.3 for r in toxicity.score_toxicity(docs, untaught).collect()} == {True}


def plain_audit(rows, labels):
    """Apply the filters one after the other, in every order."""
    words = re.compile(r"[^\x20\x09-\x0D]+").findall
    parts = {}
    for i, text, source in rows:
        text, split = text or "", words(text or "")
        fails = {"A": len(split) < 50, "B": 100 * len(set(split)) < 65 * len(split),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": bool(re.search("[#$%&*|]", text)),
                 "E": any((t or "") == text and j < i for j, t, _ in rows)}
        parts.setdefault(source or "", []).append((fails, *labels.get(i, (0, 0))))
    result = set()
    for part, docs in parts.items():
        steps, totals = [], dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if d[0][f]], [d for d in left if not d[0][f]]
                totals[f] += len(gone)
                steps.append((f, part, "".join(order), step, len(left), len(gone),
                              sum(d[0][f] for d in docs) - len(gone),
                              sum(d[0][f] and sum(d[0].values()) == 1 for d in docs),
                              sum(d[1] for d in gone), sum(d[2] for d in gone)))
        result |= {(*s, totals[f]) for f, *s in steps}
    return result


def test_audit_equals_applying_the_filters_in_every_order(spark):
    rng = np.random.default_rng(6)
    pieces = ["Word ", "word ", "# ", "other\n", "\t", "ABC ", "é漢 x "]
    texts = ["".join(rng.choice(pieces, rng.integers(0, 90))) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(60)), None, "", None]
    rows = [(i, texts[rng.integers(len(texts))], ["a", "b", None, ""][rng.integers(4)]) for i in range(150)]
    marks = {i: (int(rng.integers(2)), int(rng.integers(2))) for i in range(0, 150, 2)}
    docs = spark.createDataFrame([(*r, 1, True) for r in rows],
                                 "doc_id long, text string, source string, fails int, good boolean")
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(docs, labels)
    assert set(map(tuple, got.collect())) == plain_audit(rows, marks)
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_merges_of_sorted_lists(seed):
    rng = np.random.default_rng(seed)
    lists = [sorted(set(rng.integers(0, 40, rng.integers(0, 30)).tolist())) for _ in range(4)]
    assert filter_audit.union(lists) == sorted(set().union(*lists))
    assert filter_audit.difference(lists[0], lists[1]) == sorted(set(lists[0]) - set(lists[1]))
