"""Recall drift between two runs, against exact fractions."""

import math
import os
from collections import Counter

from intentarena import jobs
from intentarena.operators.comparison import fisher_two_sided


def _exact(right_a, n_a, right_b, n_b):
    right = right_a + right_b
    weight = lambda x: math.comb(n_a, x) * math.comb(n_b, right - x)
    tables = [weight(x) for x in range(max(0, right - n_b), min(right, n_a) + 1)]
    return sum(w for w in tables if w <= weight(right_a)) / sum(tables)


def test_fisher_matches_exact_fractions():
    for table in [(0, 5, 0, 7), (5, 5, 7, 7), (3, 9, 8, 10), (40, 90, 70, 95), (1, 300, 25, 280), (500, 1000, 480, 1000), (2, 4, 2, 4)]:
        assert math.isclose(fisher_two_sided(*table), _exact(*table), rel_tol=1e-8)
        assert math.isclose(fisher_two_sided(*table), fisher_two_sided(*table[2:], *table[:2]), rel_tol=1e-8)


def test_drift_counts_whole_log(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    n = Counter((r.model, r.groundtruth_intent, r.run_tag) for r in jobs.predictions_from_call_log(spark, root).collect())
    rows = jobs.per_label_drift_between_runs(spark, root).collect()
    want = {(m, t): (n[m, t, "0.9"], n[m, t, "0.5"]) for m, t, _ in n if t is not None and n[m, t, "0.9"] and n[m, t, "0.5"]}
    assert {(r.model, r.label): (r.n_a, r.n_b) for r in rows} == want
    assert all(math.isclose(r.p_value, _exact(r.correct_a, r.n_a, r.correct_b, r.n_b), rel_tol=1e-7) for r in rows)
