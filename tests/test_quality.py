"""Statistical jobs: held-out accuracy of the text baseline, bootstrap and consensus sanity."""

from collections import Counter

import pytest

from intentarena import jobs
from tests.compare import data_dir


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_ngram_baseline_beats_majority(spark, sf):
    rows = jobs.ngram_intent_baseline(spark, data_dir(sf)).collect()
    assert rows and all(r.sample_id % 5 == 0 and r.sample_id != 1 for r in rows)
    acc = sum(r.truth == r.pred for r in rows) / len(rows)
    majority = max(Counter(r.truth for r in rows).values()) / len(rows)
    assert acc >= majority + 0.2


def test_bootstrap_is_repeatable_and_brackets_the_estimate(spark):
    root = data_dir("sf0.01")
    a = {(r.run_tag, r.model): r for r in jobs.bootstrap_accuracy_intervals(spark, root, replicates=60, seed=3).collect()}
    b = {(r.run_tag, r.model): r for r in jobs.bootstrap_accuracy_intervals(spark, root, replicates=60, seed=3).collect()}
    assert a == b
    for r in a.values():
        assert 0.0 <= r.ci_low <= r.ci_high <= 1.0
        if r.samples >= 30:
            assert r.ci_low <= r.accuracy <= r.ci_high


def test_consensus_posteriors(spark):
    rows = jobs.consensus_truth_estimation(spark, data_dir("sf0.01"), iterations=3).collect()
    assert rows
    for r in rows:
        assert 0.0 < r.posterior <= 1.0 + 1e-9 and r.models >= 1 and not r.converged
    agree = sum(r.estimated_label == r.dataset_label for r in rows) / len(rows)
    assert agree > 0.5
