"""Speech recognition: sums over all paths against enumeration, and tuning on recorded sentences."""

import itertools

import numpy as np
import pytest
from valora.operators import recognition as R


def paths(log_p):
    """Every path with its probability, by the text it spells."""
    for path in itertools.product(range(log_p.shape[1]), repeat=len(log_p)):
        yield [k for k, _ in itertools.groupby(path) if k], path, np.exp(sum(log_p[t, k] for t, k in enumerate(path)))


@pytest.mark.parametrize("text", [[], [1], [1, 1], [2, 1, 2], [1, 1, 1], [1, 2, 1, 2, 1, 2]])
def test_token_shares_equal_an_enumeration_of_paths(text):
    scores = np.random.default_rng(1).standard_normal((5, 3))
    log_p = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
    total, expected = 0.0, np.zeros((5, 3))
    for spelled, path, p in paths(log_p):
        if spelled == text:
            total += p
            expected[range(5), path] += p
    found, shares = R.token_shares(log_p, text)
    if total:
        assert np.isclose(found, np.log(total)) and np.allclose(shares, expected / total)
    else:
        assert found == -np.inf and not shares.any()


def test_best_text_is_the_one_with_the_largest_sum_of_paths():
    rng = np.random.default_rng(3)
    for _ in range(20):
        scores = rng.standard_normal((5, 3)) * 2
        log_p = scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)
        sums = {}
        for spelled, _, p in paths(log_p):
            key = "".join(" ab"[k] for k in spelled)
            sums[key] = sums.get(key, 0) + p
        assert R.best_text(log_p, ["", "a", "b"], beam=200) == max(sums, key=sums.get)
    assert R.best_text(np.zeros((0, 3)), ["", "a", "b"]) == ""


def test_recordings_that_hold_nothing(spark):
    model = R.SpeechModel(["", "a"], np.zeros((80, 2)), np.array([9.0, 0.0]))
    rows = [(1, "a", ([], 16000)), (2, "a", ([0.0], 8000)), (3, None, None), (4, "?", ([0.1] * 900, 16000))]
    df = spark.createDataFrame(rows, "id int, said string, audio struct<array: array<float>, sampling_rate: int>")
    assert {r.id: r.hypothesis for r in R.transcribe(df, model).collect()} == {1: "", 2: "", 3: None, 4: ""}
    assert R.tune(df.where("id in (1, 3, 4)"), model, "said") is model
