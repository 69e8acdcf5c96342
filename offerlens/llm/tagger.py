"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

All functions work on a batch of equally long windows of character codes,
shaped (windows, length).
"""

from __future__ import annotations

import numpy as np

#: Codes 0 to 127 are ASCII, 128 is any other character and 129 fills short windows.
OTHER, FILL, SYMBOLS = 128, 129, 130


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def new_model(tags: int, hidden: int = 24, seed: int = 0) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    model = {"out": draw(2 * hidden, tags), "out_bias": np.zeros(tags, np.float32), "moves": np.zeros((tags, tags), np.float32)}
    for way in ("right", "left"):
        model |= {f"{way}_in": draw(SYMBOLS, 4 * hidden), f"{way}_back": draw(hidden, 4 * hidden)}
        model[f"{way}_in"][:, hidden : 2 * hidden] += 1  # open forget gates
    return model


def _run_lstm(codes: np.ndarray, weights: np.ndarray, back: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    size = back.shape[0]
    h = c = np.zeros((len(codes), size), np.float32)
    states, steps = np.empty((codes.shape[1], len(codes), size), np.float32), []
    for t in range(codes.shape[1]):
        z = weights[codes[:, t]] + h @ back
        gates, new = _sigmoid(z[:, : 3 * size]), np.tanh(z[:, 3 * size :])
        i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
        steps.append((h, c, i, f, o, new))
        c = f * c + i * new
        h = states[t] = o * np.tanh(c)
        steps[-1] += (c,)
    return states, steps


def _lstm_gradients(codes, steps, back, d_states) -> tuple[np.ndarray, np.ndarray]:
    d_steps = np.empty((len(steps), len(codes), back.shape[1]), np.float32)
    dh = dc = np.zeros_like(d_states[0])
    for t in reversed(range(len(steps))):
        h, c_old, i, f, o, new, c = steps[t]
        dh = dh + d_states[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        d_steps[t] = dz = np.hstack([dc * new * i * (1 - i), dc * c_old * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - new**2)])
        dh, dc = dz @ back.T, dc * f
    before = np.stack([s[0] for s in steps])
    order = np.argsort(codes.T, axis=None, kind="stable")
    symbols, first = np.unique(codes.T.ravel()[order], return_index=True)
    flat = d_steps.reshape(-1, back.shape[1])
    d_weights = np.zeros((SYMBOLS, back.shape[1]), np.float32)
    d_weights[symbols] = np.add.reduceat(flat[order], first)
    return d_weights, before.reshape(-1, back.shape[0]).T @ flat


def emissions(model: dict[str, np.ndarray], codes: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Score of each tag at each place, shaped (length, windows, tags), and what training needs."""
    right, right_steps = _run_lstm(codes, model["right_in"], model["right_back"])
    left, left_steps = _run_lstm(codes[:, ::-1], model["left_in"], model["left_back"])
    states = np.concatenate([right, left[::-1]], axis=2)
    return states @ model["out"] + model["out_bias"], (states, right_steps, left_steps)


def gradients(model: dict[str, np.ndarray], codes: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
    """Mean negative log-likelihood per window of the true tags, and its gradients."""
    scores, (states, right_steps, left_steps) = emissions(model, codes)
    length, n, k = scores.shape
    moves, rows = model["moves"], np.arange(n)
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[0] = scores[0]
    for t in range(1, length):
        ahead[t] = scores[t] + _log_sum(ahead[t - 1][:, :, None] + moves, 1)
    for t in reversed(range(length - 1)):
        behind[t] = _log_sum(moves + (scores[t + 1] + behind[t + 1])[:, None, :], 2)
    total = _log_sum(ahead[-1], 1)

    d_scores = np.exp(ahead + behind - total[:, None])
    d_moves, truth = np.zeros_like(moves), np.zeros(n)
    for t in range(length):
        d_scores[t, rows, tags[:, t]] -= 1
        truth += scores[t, rows, tags[:, t]]
        if t:
            pair = ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
            d_moves += np.exp(pair).sum(0)
            np.add.at(d_moves, (tags[:, t - 1], tags[:, t]), -1)
            truth += moves[tags[:, t - 1], tags[:, t]]
    size = model["right_back"].shape[0]
    d_states = d_scores @ model["out"].T
    right = _lstm_gradients(codes, right_steps, model["right_back"], d_states[:, :, :size])
    left = _lstm_gradients(codes[:, ::-1], left_steps, model["left_back"], d_states[::-1, :, size:])
    grads = {
        "out": states.reshape(-1, 2 * size).T @ d_scores.reshape(-1, k),
        "out_bias": d_scores.sum((0, 1)),
        "moves": d_moves,
        "right_in": right[0],
        "right_back": right[1],
        "left_in": left[0],
        "left_back": left[1],
    }
    return float((total - truth).mean()), {name: g / n for name, g in grads.items()}


def train(codes: np.ndarray, tags: np.ndarray, n_tags: int, steps: int = 500, batch: int = 64, rate: float = 0.04) -> dict[str, np.ndarray]:
    """Fit a new model to tagged windows with Adam."""
    model, rng = new_model(n_tags), np.random.default_rng(1)
    mean = {name: np.zeros_like(w) for name, w in model.items()}
    spread = {name: np.zeros_like(w) for name, w in model.items()}
    for step in range(1, steps + 1):
        some = rng.integers(0, len(codes), batch)
        _, grads = gradients(model, codes[some], tags[some])
        pace = rate * (1 - (step - 1) / steps)
        for name, g in grads.items():
            mean[name] = 0.9 * mean[name] + 0.1 * g
            spread[name] = 0.99 * spread[name] + 0.01 * g * g
            step_size = pace * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            model[name] = (model[name] - step_size * mean[name] / (np.sqrt(spread[name]) + 1e-6)).astype(np.float32)
    return model


def best_tags(model: dict[str, np.ndarray], codes: np.ndarray) -> np.ndarray:
    """The likeliest tags of each window as a whole (Viterbi)."""
    scores, _ = emissions(model, codes)
    best, came = scores[0], []
    for t in range(1, len(scores)):
        ways = best[:, :, None] + model["moves"]
        came.append(ways.argmax(1))
        best = scores[t] + ways.max(1)
    tags = [best.argmax(1)]
    for step in reversed(came):
        tags.append(np.take_along_axis(step, tags[-1][:, None], 1)[:, 0])
    return np.stack(tags[::-1], axis=1)
