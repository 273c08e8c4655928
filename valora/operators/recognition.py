"""Speech recognition with a small linear model over log-Mel frames: transcribe recordings, and tune the model on more.

The model gives every frame a score per token. Token 0 is the blank, which stands for no letter; a text is any path
of tokens through the frames with repeats merged and blanks dropped. ``best_text`` searches for the text of the
largest total probability over its paths, and ``token_shares`` follows all paths of a known text (connectionist
temporal classification), so that recordings need no time marks to learn from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valora.operators.audio import HOP, N_FFT, N_MELS, _clips, log_mel, mel_filters, resample
from valora.sources.rowranges import with_values

BEAM = 8
# Tokens less likely than this in a frame start no new texts.
LEAST = 1e-3


@dataclass
class SpeechModel:
    """Scores are ``frames @ weights + bias``; ``tokens`` holds one character each, the blank's being empty."""

    tokens: list[str]
    weights: np.ndarray
    bias: np.ndarray

    def log_probabilities(self, frames: np.ndarray) -> np.ndarray:
        scores = frames @ self.weights + self.bias
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)


def load_speech_model(table: DataFrame, sharpness: float = 1.0) -> SpeechModel:
    """The model in a table of ``token_id``, ``token``, ``bias`` and ``weights``, one row per token of the alphabet.

    Scores that rank tokens well may still be too close together to be read as probabilities: ``sharpness`` multiplies
    them. Without it, texts that waver between two similar letters add up more paths than the right one.
    """
    rows = sorted(table.select("token_id", "token", "bias", "weights").collect())
    weights, bias = np.array([r.weights for r in rows]).T, np.array([r.bias for r in rows])
    return SpeechModel([r.token for r in rows], weights * sharpness, bias * sharpness)


def frames_of(samples: np.ndarray, rate: int, filters: np.ndarray) -> np.ndarray:
    """Log-Mel frames of a whole recording, one row per 10 ms; none of an empty one."""
    samples = resample(samples, rate)
    if not len(samples):
        return np.zeros((0, N_MELS), np.float32)
    return log_mel(samples, filters, max(N_FFT, -(-len(samples) // HOP) * HOP)).T


def best_text(log_p: np.ndarray, tokens: list[str], beam: int = BEAM) -> str:
    """The most probable text, by a search that keeps the ``beam`` best beginnings.

    Each beginning carries the probability of its paths that end in a blank and of those that end in its last
    letter: only the former can repeat that letter. Probabilities are relative to the best beginning's.
    """
    kept = {"": (1.0, 0.0)}
    likely = [[(tokens[t], float(p[t])) for t in np.flatnonzero(p > LEAST) if t] for p in np.exp(log_p)]
    for starts, blank_p in zip(likely, np.exp(log_p[:, 0]).tolist()):
        p_of = dict(starts)
        blanks, letters = {}, {}
        for text, (blank, letter) in kept.items():
            blanks[text] = blanks.get(text, 0.0) + (blank + letter) * blank_p
            last = text[-1:]
            if last in p_of:
                letters[text] = letters.get(text, 0.0) + letter * p_of[last]
            for t, p in starts:
                letters[text + t] = letters.get(text + t, 0.0) + (blank if t == last else blank + letter) * p
        totals = {text: blanks.get(text, 0.0) + letters.get(text, 0.0) for text in blanks | letters}
        best = sorted(totals, key=totals.get, reverse=True)[:beam]
        top = totals[best[0]] or 1.0
        kept = {text: (blanks.get(text, 0.0) / top, letters.get(text, 0.0) / top) for text in best}
    return next(iter(kept))


def token_shares(log_p: np.ndarray, text: list[int]) -> tuple[float, np.ndarray]:
    """Log probability of a text, and the share of its paths that pass each frame by each token.

    A text with more letters than the recording has frames has no path: its shares are 0.
    """
    states = np.zeros(2 * len(text) + 1, dtype=np.int64)
    states[1::2] = text
    # A blank between two letters can be left out unless they are equal.
    skip = np.zeros(len(states), dtype=bool)
    skip[3::2] = states[3::2] != states[1:-2:2]
    emit = log_p[:, states]

    def forward(emit: np.ndarray, skip: np.ndarray) -> np.ndarray:
        at = np.full(emit.shape, -np.inf)
        at[0, :2] = emit[0, :2]
        for t in range(1, len(emit)):
            before = at[t - 1]
            reach = np.logaddexp(before[1:], before[:-1])
            at[t, 0], at[t, 1:] = before[0], reach
            at[t, 2:] = np.where(skip[2:], np.logaddexp(at[t, 2:], before[:-2]), at[t, 2:])
            at[t] += emit[t]
        return at

    with np.errstate(invalid="ignore"):
        ahead = forward(emit, skip)
        # Backwards, a state is skipped to from two states on.
        skip_back = np.concatenate((skip[2:], [False, False]))[::-1]
        behind = forward(emit[::-1, ::-1], skip_back)[::-1, ::-1]
        total = np.logaddexp.reduce(ahead[-1, -2:])
        if not np.isfinite(total):
            return -np.inf, np.zeros_like(log_p)
        share = np.exp(ahead + behind - emit - total)
    wanted = np.zeros_like(log_p)
    for state, token in enumerate(states):
        wanted[:, token] += share[:, state]
    return float(total), wanted


def moments(frames: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """What learning needs of a recording: each token's frames and their sum, and the frames' products, in one flat array."""
    return np.concatenate([shares.sum(axis=0), (shares.T @ frames).ravel(), (frames.T @ (frames * shares.sum(axis=1)[:, None])).ravel()])


def fitted(total: np.ndarray, model: SpeechModel, prior: float = 1.0, ridge: float = 1e-3) -> SpeechModel:
    """The linear model that separates the tokens best (linear discriminants) given summed ``moments``.

    Tokens without frames keep their old scores.
    """
    k, d = len(model.tokens), model.weights.shape[0]
    n, sums, products = total[:k], total[k:k + k * d].reshape(k, d), total[k + k * d:].reshape(d, d)
    means = sums / np.maximum(n, 1e-9)[:, None]
    spread = (products - sums.T @ means) / n.sum() + ridge * np.eye(d)
    weights = np.linalg.solve(spread, means.T)
    bias = np.log(n + prior) - 0.5 * (weights * means.T).sum(axis=0)
    seen = n > 0.5
    return SpeechModel(model.tokens, np.where(seen, weights, model.weights), np.where(seen, bias, model.bias))


def transcribe(recordings: DataFrame, model: SpeechModel, audio: str = "audio", out: str = "hypothesis") -> DataFrame:
    """Replace ``audio`` by the text that the model hears; null without a recording. Other columns are carried along.

    Recordings may have been left in their files (see ``valora.sources.rowranges``), here and in ``tune``.
    """
    prepared = recordings.withColumn(out, F.lit(None).cast("string"))
    others = [c for c in prepared.columns if c != audio]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = mel_filters()
        for batch in with_values(batches, audio):
            valid = batch[audio].is_valid().to_pylist()
            texts = [best_text(model.log_probabilities(frames_of(x, rate, filters)), model.tokens) if there else None
                     for (x, rate), there in zip(_clips(batch[audio]), valid)]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if c == out else batch[c] for c in others], names=others)

    return prepared.mapInArrow(run, prepared.drop(audio).schema)


def tune(recordings: DataFrame, model: SpeechModel, text: str, rounds: int = 3, audio: str = "audio") -> SpeechModel:
    """Fit the model to recordings and what is said in them.

    In each round, every recording's text is laid over its frames in all ways, as probable as the current model has them;
    the sums of these ``moments`` give the next model. Only sums leave the tasks, so the work grows with the
    recordings and the result's size doesn't. Texts that are null, empty, or hold a letter without a token are left out.
    """
    ids = {token: i for i, token in enumerate(model.tokens) if token}
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], model: SpeechModel = model) -> Iterator[pa.RecordBatch]:
            filters, total = mel_filters(), None
            for batch in with_values(batches, audio):
                there = batch[audio].is_valid().to_pylist()
                for (x, rate), said, valid in zip(_clips(batch[audio]), batch[text].to_pylist(), there):
                    frames = frames_of(x, rate, filters) if valid else ()
                    if len(frames) and all(c in ids for c in said):
                        _, shares = token_shares(model.log_probabilities(frames), [ids[c] for c in said])
                        part = moments(frames, shares)
                        total = part if total is None else total + part
            if total is not None:
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], names=["at", "part"])

        usable = recordings.where(F.col(audio).isNotNull() & (F.col(text) != "")).select(audio, text)
        sums = usable.mapInArrow(add, "at int, part double").groupBy("at").agg(F.sum("part").alias("part")).collect()
        if not sums:
            return model
        model = fitted(np.array([r.part for r in sorted(sums)]), model)
    return model
