"""A small gated recurrent network over words that are grouped in classes, in numpy.

The network reads each word and its class, and predicts the class of the next
word and then the word among those of its class. Words are numbered class by
class; ``borders`` says where each class starts. Without it every class is
one word.

Many documents run side by side in lanes; a lane carries its state from
window to window and starts afresh with every document, so a document of any
length is scored whole. Training cuts the gradient at window borders, and
long documents into parts that can run side by side.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np

HIDDEN = 16
STEPS = 32  # per window
LANES = 512
TOGETHER = 16384  # tokens scored at a time
LEAST_WINDOWS = 64
LONGEST = 4096  # words of a document that training reads in one go
RATE = 0.01
WORD_RATE = 0.1


def new_parameters(classes: int, hidden: int = HIDDEN, seed: int = 7, words: int | None = None) -> dict[str, np.ndarray]:
    rng = np.random.default_rng(seed)

    def some(*shape):
        return (rng.standard_normal(shape) / np.sqrt(hidden)).astype(np.float32)

    n = classes if words is None else words
    return {
        "read": some(classes, 3 * hidden), "keep": some(hidden, 3 * hidden),
        "say": some(hidden, classes) * np.float32(0.1), "bias": np.zeros(classes, dtype=np.float32),
        "word_read": np.zeros((n, 3 * hidden), dtype=np.float32),
        "word_say": np.zeros((n, hidden), dtype=np.float32), "word_bias": np.zeros(n, dtype=np.float32),
    }


def pack_parameters(p: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([p[k].ravel() for k in sorted(p)])


def unpack_parameters(flat: np.ndarray, classes: int, hidden: int = HIDDEN, words: int | None = None) -> dict[str, np.ndarray]:
    out, at = new_parameters(classes, hidden, words=words), 0
    for k in sorted(out):
        out[k] = flat[at : at + out[k].size].reshape(out[k].shape).astype(np.float32)
        at += out[k].size
    return out


@dataclass
class Lanes:
    """Documents end to end in lanes: input and target words by step and lane, and where each document lies."""

    inputs: np.ndarray
    targets: np.ndarray
    starts: np.ndarray  # True where a document begins
    used: np.ndarray  # False on the padding at a lane's end
    lane: np.ndarray
    first: np.ndarray


def in_lanes(words: np.ndarray, borders: np.ndarray, end: int = 0, lanes: int = LANES) -> Lanes:
    """Deal documents (``words[borders[i]:borders[i+1]]``, each ending with word ``end``) to lanes of like length.

    Few tokens make fewer lanes, not shorter ones, so training always takes
    many steps.
    """
    sizes = np.diff(borders)
    n = int(min(lanes, max(1, sizes.sum() // max(sizes.max(initial=1), LEAST_WINDOWS * STEPS))))
    heap = [(0, i) for i in range(n)]
    lane, first = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    for doc in np.argsort(-sizes, kind="stable"):
        at, i = heapq.heappop(heap)
        lane[doc], first[doc] = i, at
        heapq.heappush(heap, (at + int(sizes[doc]), i))
    steps = -(-max(at for at, _ in heap) // STEPS) * STEPS
    place = np.repeat(lane * steps + first - borders[:-1], sizes) + np.arange(len(words))
    targets, used = np.full(n * steps, end, dtype=np.int64), np.zeros(n * steps, dtype=bool)
    targets[place], used[place] = words, True
    inputs, starts = np.roll(targets, 1), np.zeros(n * steps, dtype=bool)
    starts[lane * steps + first] = True
    inputs[starts] = end
    shaped = [np.ascontiguousarray(x.reshape(n, steps).T) for x in (inputs, targets, starts, used)]
    return Lanes(*shaped, lane, first)


def in_parts(borders: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """``borders`` and further ones between them, so that no part is longer than ``longest``."""
    parts = -(-np.diff(borders) // longest)
    nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    return np.append(np.repeat(borders[:-1], parts) + longest * nth, borders[-1])


def _borders(p, borders: np.ndarray | None) -> np.ndarray:
    return np.arange(len(p["bias"]) + 1) if borders is None else borders


def _class_of(borders: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(borders) - 1), np.diff(borders))


def _forward(p, inputs, starts, state, borders):
    """States after each step, and what the backward pass needs."""
    hidden = p["keep"].shape[0]
    table = p["read"][_class_of(borders)] + p["word_read"]
    given, trace, states = table[inputs], [], np.empty((len(inputs), len(state), hidden), dtype=np.float32)
    for t in range(len(inputs)):
        if starts[t].any():
            state = np.where(starts[t][:, None], np.float32(0), state)
        own = state @ p["keep"]
        gates = 1 / (1 + np.exp(-(given[t, :, : 2 * hidden] + own[:, : 2 * hidden])))
        reset, update = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(given[t, :, 2 * hidden :] + reset * own[:, 2 * hidden :])
        trace.append((state, own[:, 2 * hidden :], reset, update, new))
        state = new + update * (state - new)
        states[t] = state
    return states, trace


def _softmax(seen, say, chosen):
    """Log-probabilities of the ``chosen`` columns of ``seen @ say.T``, its exponentials and their sums.

    All of ``seen`` lies between -1 and 1, and its last column is 1. So the
    largest possible value of every column is known, and as a rule one shift
    keeps all rows from overflowing or vanishing.
    """
    reach, bias = np.abs(say[:, :-1]).sum(axis=1), say[:, -1]
    top = (bias + reach).max()
    if top - (bias - reach).max() < 60:
        say = say.copy()
        say[:, -1] -= top
        weights = seen @ say.T
    else:
        weights = seen @ say.T
        weights -= weights.max(axis=1, keepdims=True)
    found = weights[np.arange(len(seen)), chosen]
    np.exp(weights, out=weights)
    total = weights @ np.ones(len(say), dtype=weights.dtype)
    return found - np.log(total), weights, total


def _with_ones(states):
    """All states as rows, each with a 1 after it."""
    rows = states.reshape(-1, states.shape[-1])
    return np.concatenate([rows, np.ones((len(rows), 1), dtype=rows.dtype)], axis=1)


def _predict(p, states, targets):
    """Log-probabilities of the target classes, and the softmax over classes."""
    return _softmax(_with_ones(states), np.column_stack([p["say"].T, p["bias"]]), targets.ravel())


def _predict_words(p, states, targets, borders, share=None, grads=None):
    """Log-probabilities of the targets among the words of their classes.

    With each token's ``share`` in the loss, the words' gradients are put in
    ``grads``, and the states' gradient is returned too.
    """
    hidden, targets, class_of = states.shape[-1], targets.ravel(), _class_of(borders)[targets.ravel()]
    flat = _with_ones(states)
    says = np.column_stack([p["word_say"], p["word_bias"]])
    out, onto = np.zeros(len(flat), dtype=flat.dtype), np.zeros((len(flat), hidden), flat.dtype) if grads is not None else None
    order = np.argsort(class_of.astype(np.uint16), kind="stable")
    cuts = np.append(0, np.cumsum(np.bincount(class_of, minlength=len(borders) - 1)))
    for c in np.flatnonzero((np.diff(borders) > 1) & (np.diff(cuts) > 0)):
        own, tokens = slice(borders[c], borders[c + 1]), order[cuts[c] : cuts[c + 1]]
        seen, say, chosen = flat[tokens], says[own], targets[tokens] - borders[c]
        out[tokens], weights, total = _softmax(seen, say, chosen)
        if grads is not None:
            weights[np.arange(len(tokens)), chosen] -= total
            scale = (share[tokens] / total)[:, None]
            found = weights.T @ (seen * scale)
            grads["word_say"][own], grads["word_bias"][own] = found[:, :hidden], found[:, hidden]
            onto[tokens] = (weights @ say[:, :hidden]) * scale
    return out, onto


def score(p: dict[str, np.ndarray], lanes: Lanes, borders: np.ndarray | None = None) -> np.ndarray:
    """The natural log-probability of every document's words."""
    borders = _borders(p, borders)
    steps, n = lanes.inputs.shape
    state, out = np.zeros((n, p["keep"].shape[0]), dtype=np.float32), np.zeros((steps, n))
    window = max(STEPS, TOGETHER // max(n, 1))
    for t in range(0, steps, window):
        part = slice(t, t + window)
        states, _ = _forward(p, lanes.inputs[part], lanes.starts[part], state, borders)
        targets = lanes.targets[part]
        found = _predict(p, states, _class_of(borders)[targets])[0] + _predict_words(p, states, targets, borders)[0]
        out[part] = found.reshape(-1, n)
        state = states[-1]
    flat = np.where(lanes.used, out, 0).T.ravel()
    begins = lanes.lane * steps + lanes.first
    order = np.argsort(begins)
    sums = np.empty(len(begins))
    sums[order] = np.add.reduceat(flat, begins[order]) if len(begins) else 0
    return sums


class Trainer:
    """Truncated backpropagation, one step per window of all lanes.

    Most words are missing from most windows. Adam would take the long
    stretches without a word for a trend, so the words' own parameters are
    learned by Adagrad, which starts as if each word had been seen once.
    """

    def __init__(self, p: dict[str, np.ndarray], rate: float = RATE, borders: np.ndarray | None = None):
        self.p, self.rate, self.turn = {k: v.copy() for k, v in p.items()}, rate, 0
        self.borders, self.once = _borders(p, borders), 1.0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))

    def learn(self, lanes: Lanes) -> None:
        state = np.zeros((lanes.inputs.shape[1], self.p["keep"].shape[0]), dtype=np.float32)
        for t in range(0, len(lanes.inputs), STEPS):
            part = slice(t, t + STEPS)
            state = self._window(lanes.inputs[part], lanes.targets[part], lanes.starts[part], lanes.used[part], state)

    def _window(self, inputs, targets, starts, used, state):
        p, hidden = self.p, self.p["keep"].shape[0]
        states, trace = _forward(p, inputs, starts, state, self.borders)
        classes = _class_of(self.borders)[targets]
        _, weights, total = _predict(p, states, classes)
        error = weights / total[:, None]
        error[np.arange(len(error)), classes.ravel()] -= 1
        self.once = 1 / max(used.sum(), 1)
        share = (used.ravel() * self.once).astype(np.float32)
        error *= share[:, None]
        flat = states.reshape(-1, hidden)
        grads = {"say": flat.T @ error, "bias": error.sum(axis=0), "keep": np.zeros_like(p["keep"])}
        grads |= {k: np.zeros_like(p[k]) for k in ("word_read", "word_say", "word_bias")}
        onto = _predict_words(p, states, targets, self.borders, share, grads)[1]
        onto = (onto + error @ p["say"].T).reshape(states.shape)
        given = np.empty((*inputs.shape, 3 * hidden), dtype=np.float32)
        later = np.zeros_like(state)
        for t in reversed(range(len(inputs))):
            before, own, reset, update, new = trace[t]
            d = onto[t] + later
            d_new = d * (1 - update) * (1 - new * new)
            given[t, :, :hidden] = d_new * own * reset * (1 - reset)
            given[t, :, hidden : 2 * hidden] = d * (before - new) * update * (1 - update)
            given[t, :, 2 * hidden :] = d_new
            inner = given[t].copy()
            inner[:, 2 * hidden :] *= reset
            grads["keep"] += before.T @ inner
            later = d * update + inner @ p["keep"].T
            later[starts[t]] = 0
        order = np.argsort(inputs.ravel().astype(np.uint16), kind="stable")
        seen, first = np.unique(inputs.ravel()[order], return_index=True)
        grads["word_read"][seen] = np.add.reduceat(given.reshape(-1, 3 * hidden)[order], first)
        grads["read"] = np.add.reduceat(grads["word_read"], self.borders[:-1])
        self._step(grads)
        return states[-1]

    def _step(self, grads) -> None:
        self.turn += 1
        scale = self.rate * np.sqrt(1 - 0.99**self.turn) / (1 - 0.9**self.turn)
        for k, g in grads.items():
            if k.startswith("word_"):
                self.square[k] += g * g
                self.p[k] -= np.float32(WORD_RATE) * g / np.sqrt(self.square[k] + np.float32(self.once**2))
                continue
            self.mean[k] += 0.1 * (g - self.mean[k])
            self.square[k] += 0.01 * (g * g - self.square[k])
            self.p[k] -= (scale * self.mean[k] / (np.sqrt(self.square[k]) + 1e-8)).astype(np.float32)
