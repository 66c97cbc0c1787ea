"""A gated recurrent language model in numpy with a class-factored output softmax.

The next word's probability is that of its class times that of the word within the class. Frequent words
are spread over ``HEAD`` classes with a softmax of their own. Every other word belongs to one of ``TAIL``
classes by its last bytes; its share within the class comes from corpus counts, which the caller adds.
"""

from __future__ import annotations

import copy
import heapq
import zlib
from collections import Counter

import numpy as np

WORDS = 1536
HEAD, TAIL = 32, 64
SLOTS = WORDS // HEAD
STATE = 24
WINDOW = 32
LANES = (8, 256)
UPDATES = 200
LONGEST = 1024
END = b""
BLOCK = 1024
LARGEST = 60


def tail_class(word: bytes) -> int:
    return HEAD + zlib.crc32(word[-2:]) % TAIL


def lanes_of(sizes: np.ndarray, lanes: int) -> list[list[int]]:
    """Spread documents over about ``lanes`` rows of equal length, longest first; fewer if one is very long."""
    lanes = max(1, min(lanes, int(sizes.sum()) // int(sizes.max())))
    rows: list[list[int]] = [[] for _ in range(lanes)]
    filled = [(0, k) for k in range(lanes)]
    for d in np.argsort(-sizes, kind="stable").tolist():
        n, k = filled[0]
        rows[k].append(d)
        heapq.heapreplace(filled, (n + int(sizes[d]), k))
    return rows


def aligned(sizes: np.ndarray, lanes: int) -> tuple[np.ndarray, np.ndarray]:
    """For each step and lane, the token read there (-1: none), and whether a document begins."""
    starts = np.cumsum(sizes) - sizes
    rows = lanes_of(sizes, lanes)
    steps = max(int(sizes[r].sum()) for r in rows)
    token = np.full((steps, len(rows)), -1, np.int64)
    begins = np.zeros((steps, len(rows)), bool)
    for lane, docs in enumerate(rows):
        at = 0
        for d in docs:
            n = int(sizes[d])
            token[at : at + n, lane] = np.arange(starts[d], starts[d] + n)
            begins[at, lane] = True
            at += n
    return token, begins


def logits(weights: np.ndarray, bias: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Scores of all choices for each column of states, such that their exponentials don't overflow.

    The last row of ``columns`` is 1, for the bias. States lie between -1 and 1, so the weights bound the scores.
    Only if the bound is high is each column's maximum subtracted.
    """
    both = np.vstack((weights, bias))
    x = both.T @ columns
    if not np.abs(both).sum(axis=0).max() < LARGEST:
        x -= x.max(axis=0)
    return x


def loss_gradient(x: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """Softmax of each column of ``logits`` less 1 in the right row, over ``n``; ``x`` is used up."""
    np.exp(x, out=x)
    x *= np.float32(1 / n) / x.sum(axis=0)
    x[rows, np.arange(len(rows))] -= np.float32(1 / n)
    return x


def log_share(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Per column of ``logits``, the logarithm of the softmax in one row; ``x`` is used up."""
    own = x[rows, np.arange(len(rows))]
    np.exp(x, out=x)
    return own - np.log(x.sum(axis=0))


def with_ones(columns: np.ndarray) -> np.ndarray:
    """The same columns, laid out row by row, with a last row of 1."""
    out = np.ones((len(columns) + 1, columns.shape[1]), columns.dtype)
    out[:-1] = columns
    return out


def blocks(n: int) -> list[slice]:
    """Ranges of columns that are small enough to stay in a core's cache."""
    return [slice(k, k + BLOCK) for k in range(0, n, BLOCK)]


class RecurrentModel:
    """Weights, vocabulary, training and scoring."""

    def __init__(self, counts: Counter, rare: np.ndarray | None = None, seed: int = 5):
        """``counts`` of words or of numbers that stand for them; ``rare`` counts all others by tail class."""
        rng = np.random.default_rng(seed)
        common = [w for w, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:WORDS]]
        self.words = {w: k for k, w in enumerate(common)}
        n = WORDS + TAIL
        normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        self.p = {
            "x": normal(n, 3 * STATE), "zr": normal(STATE, 2 * STATE), "n": normal(STATE, STATE), "bias": np.zeros(3 * STATE, np.float32),
            "c": normal(STATE, HEAD + TAIL), "cb": np.zeros(HEAD + TAIL, np.float32), "w": normal(HEAD, STATE, SLOTS), "wb": np.zeros((HEAD, SLOTS), np.float32),
        }
        share = np.ones(HEAD + TAIL)
        if rare is not None:
            share[HEAD:] += rare
        for w, k in counts.items():
            at = self.words.get(w)
            share[tail_class(w) if at is None else at % HEAD] += k
        self.p["cb"][:] = np.log(share / share.sum())
        self.p["wb"].T.flat[: len(common)] = np.log([counts[w] for w in common])
        self.p["wb"].T.flat[len(common) :] = -20

    def symbols(self, words: list, tails: list[int] | None = None) -> np.ndarray:
        """A frequent word's number, or ``WORDS`` plus the number of a tail class."""
        get = self.words.get
        tails = [tail_class(w) for w in words] if tails is None else tails
        return np.array([get(w, WORDS - HEAD + k) for w, k in zip(words, tails, strict=True)], np.int64)

    @staticmethod
    def classes(symbols: np.ndarray) -> np.ndarray:
        return np.where(symbols < WORDS, symbols % HEAD, symbols - WORDS + HEAD)

    def run(self, symbols: np.ndarray, begins: np.ndarray, state: np.ndarray, keep: bool = False) -> tuple[np.ndarray, np.ndarray, list]:
        """States before each step (0 where a document begins), the last state, and what training needs."""
        p = self.p
        before = np.empty((*symbols.shape, STATE), np.float32)
        half = np.float32(0.5)
        inputs = p["x"] + p["bias"]
        inputs[:, : 2 * STATE] *= half
        gates = p["zr"] * half
        tape = []
        fresh = begins.any(axis=1).tolist()
        for t in range(len(symbols)):
            if fresh[t]:
                state = np.where(begins[t][:, None], np.float32(0), state)
            before[t] = state
            x = inputs.take(symbols[t], axis=0)
            zr = state @ gates
            zr += x[:, : 2 * STATE]
            np.tanh(zr, out=zr)
            zr *= half
            zr += half
            z, r = zr[:, :STATE], zr[:, STATE:]
            new = (r * state) @ p["n"]
            new += x[:, 2 * STATE :]
            np.tanh(new, out=new)
            if keep:
                tape.append((z, r, new))
            state = state + z * (new - state)
        return before, state, tape

    def log_probabilities(self, before: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Natural log probability of each symbol given the state before it."""
        classes = self.classes(symbols)
        order = np.argsort(classes.astype(np.int16), kind="stable")
        columns, classes, slots = with_ones(before[order].T), classes[order], symbols[order] // HEAD
        cuts = np.searchsorted(classes, np.arange(HEAD + 1))
        found = np.empty(len(classes), np.float32)
        for own in blocks(len(classes)):
            found[own] = log_share(logits(self.p["c"], self.p["cb"], columns[:, own]), classes[own])
        for c in range(HEAD):
            own = slice(cuts[c], cuts[c + 1])
            if cuts[c] < cuts[c + 1]:
                found[own] += log_share(logits(self.p["w"][c], self.p["wb"][c], columns[:, own]), slots[own])
        out = np.empty_like(found)
        out[order] = found
        return out

    def score(self, symbols: np.ndarray, sizes: np.ndarray, lanes: int = 256) -> np.ndarray:
        """Log probability of every token; the state is carried over windows to each document's end."""
        token, begins = aligned(sizes, lanes)
        out = np.empty(len(symbols), np.float32)
        state = np.zeros((token.shape[1], STATE), np.float32)
        for t in range(0, len(token), WINDOW):
            part = token[t : t + WINDOW]
            read = symbols[part]
            before, state, _ = self.run(read, begins[t : t + WINDOW], state)
            real = part >= 0
            out[part[real]] = self.log_probabilities(before[real], read[real])
        return out

    def train(self, symbols: np.ndarray, sizes: np.ndarray, number: int = 0, passes: int = 1, rate: float = 0.02) -> None:
        """Pass ``number`` of ``passes``: truncated backpropagation over windows of ``WINDOW`` steps, with Adam.

        Texts of more than ``LONGEST`` tokens are cut for this, so that all lanes stay busy. As many lanes are read
        side by side as leave about ``UPDATES`` steps to learn from, within the bounds of ``LANES``.
        """
        sizes = np.concatenate([np.diff(np.append(np.arange(0, n, LONGEST), n)) for n in sizes])
        token, begins = aligned(sizes, min(max(int(sizes.sum()) // (UPDATES * WINDOW), LANES[0]), LANES[1]))
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        windows = -(-len(token) // WINDOW)
        state = np.zeros((token.shape[1], STATE), np.float32)
        for done, t in enumerate(range(0, len(token), WINDOW), 1):
            part = token[t : t + WINDOW]
            grads, state = self.gradients(symbols[part], begins[t : t + WINDOW], part >= 0, state)
            step = rate * (1 - (number * windows + done) / (passes * windows + 1))
            for k, g in grads.items():
                np.clip(g, -1, 1, out=g)
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.p[k] -= (step * (first[k] / (1 - 0.9**done)) / (np.sqrt(second[k] / (1 - 0.99**done)) + 1e-6)).astype(np.float32)

    def weights(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([v.ravel() for v in self.p.values()])

    def with_weights(self, row: np.ndarray) -> RecurrentModel:
        """The same vocabulary with other weights, as ``weights`` gives them."""
        model = copy.copy(self)
        cuts = np.cumsum([v.size for v in self.p.values()])[:-1]
        model.p = {k: part.reshape(v.shape).astype(np.float32) for (k, v), part in zip(self.p.items(), np.split(row, cuts), strict=True)}
        return model

    def gradients(self, symbols: np.ndarray, begins: np.ndarray, real: np.ndarray, state: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean loss over one window, and the state after it."""
        p, n = self.p, max(1, int(real.sum()))
        before, state, tape = self.run(symbols, begins, state, keep=True)
        g = {k: np.zeros_like(v) for k, v in p.items()}
        classes = self.classes(symbols[real])
        order = np.argsort(classes.astype(np.int16), kind="stable")
        columns, classes, slots = with_ones(before[real][order].T), classes[order], symbols[real][order] // HEAD
        cuts = np.searchsorted(classes, np.arange(HEAD + 1))
        back = np.empty_like(columns[:-1])
        for own in blocks(len(classes)):
            d = loss_gradient(logits(p["c"], p["cb"], columns[:, own]), classes[own], n)
            both = columns[:, own] @ d.T
            g["c"] += both[:-1]
            g["cb"] += both[-1]
            back[:, own] = p["c"] @ d
        for c in range(HEAD):
            own = slice(cuts[c], cuts[c + 1])
            if cuts[c] < cuts[c + 1]:
                d = loss_gradient(logits(p["w"][c], p["wb"][c], columns[:, own]), slots[own], n)
                both = columns[:, own] @ d.T
                g["w"][c], g["wb"][c] = both[:-1], both[-1]
                back[:, own] += p["w"][c] @ d
        into = np.zeros_like(before)
        into[tuple(at[order] for at in np.nonzero(real))] = back.T
        later = np.zeros_like(state)
        inputs = np.empty((*symbols.shape, 3 * STATE), back.dtype)
        back_n, back_zr = np.ascontiguousarray(p["n"].T), np.ascontiguousarray(p["zr"].T)
        for t in range(len(symbols) - 1, -1, -1):
            z, r, new = tape[t]
            old, dx = before[t], inputs[t]
            dn = later * z * (1 - new * new)
            inner = dn @ back_n
            dx[:, :STATE] = later * (new - old) * z * (1 - z)
            dx[:, STATE : 2 * STATE] = inner * old * r * (1 - r)
            dx[:, 2 * STATE :] = dn
            later = later * (1 - z) + inner * r + dx[:, : 2 * STATE] @ back_zr + into[t]
            later[begins[t]] = 0
        dx, old = inputs.reshape(-1, 3 * STATE), before.reshape(-1, STATE)
        g["n"] = (np.concatenate([r for _, r, _ in tape]) * old).T @ dx[:, 2 * STATE :]
        g["zr"] = old.T @ dx[:, : 2 * STATE]
        g["bias"] = dx.sum(axis=0)
        order = np.argsort(symbols.astype(np.int16), axis=None, kind="stable")
        own = symbols.ravel()[order]
        heads = np.flatnonzero(np.append(True, own[1:] != own[:-1]))
        g["x"][own[heads]] = np.add.reduceat(dx[order], heads)
        return g, state
