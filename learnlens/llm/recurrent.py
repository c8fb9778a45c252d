"""A gated recurrent language model with a class-factored softmax, trained by truncated backpropagation."""

from __future__ import annotations

import heapq

import numpy as np


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def _softmax(x: np.ndarray) -> np.ndarray:
    """Softmax of each row, in place."""
    x -= x.max(axis=1, keepdims=True)
    np.exp(x, out=x)
    x /= x.sum(axis=1, keepdims=True)
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class RecurrentModel:
    """Predicts the next of ``classes * width`` known tokens, or that it is any other.

    Token i is member i % width of class i // width; all other tokens share the
    last number and the last class. Arrays: ``inputs`` (per token), ``state`` (recurrent weights), ``to_class``,
    ``class_bias``, ``to_word``, ``word_bias``.
    """

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.a = arrays
        self.classes, self.hidden, self.width = arrays["to_word"].shape
        self.other = self.classes * self.width
        self.squares = None

    @classmethod
    def from_counts(cls, counts: np.ndarray, other: float, width: int = 64, hidden: int = 32, seed: int = 3) -> RecurrentModel:
        """A model that starts from the tokens' frequencies; ``counts`` holds a multiple of ``width`` tokens."""
        rng, groups = np.random.default_rng(seed), counts.reshape(-1, width).astype(np.float64) + 1e-6
        small = lambda *s: rng.normal(0, 0.1, s).astype(np.float32)
        total = np.append(groups.sum(axis=1), other + 1e-6)
        return cls({"inputs": small(counts.size + 1, 3 * hidden), "state": small(hidden, 3 * hidden),
                    "to_class": small(hidden, len(groups) + 1) / 10, "class_bias": np.log(total / total.sum()).astype(np.float32),
                    "to_word": small(len(groups), hidden, width) / 10,
                    "word_bias": np.log(groups / groups.sum(axis=1, keepdims=True)).astype(np.float32)})

    def _step(self, x: np.ndarray, h: np.ndarray) -> tuple:
        n, a = self.hidden, h @ self.a["state"]
        gates = _sigmoid(x[:, :2 * n] + a[:, :2 * n])
        z, r = gates[:, :n], gates[:, n:]
        new = np.tanh(x[:, 2 * n:] + r * a[:, 2 * n:])
        return new + z * (h - new), z, r, new, a[:, 2 * n:]

    def _by_class(self, y: np.ndarray):
        """The positions of the tokens of each class that occurs, except the last class."""
        group = y // self.width
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(self.classes + 1))
        return group, [(c, order[cuts[c]:cuts[c + 1]]) for c in range(self.classes) if cuts[c] < cuts[c + 1]]

    def log_probabilities(self, h: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each next token ``y`` after the states ``h``."""
        group, parts = self._by_class(y)
        out = _log_softmax(h @ self.a["to_class"] + self.a["class_bias"])[np.arange(len(y)), group]
        for c, at in parts:
            out[at] += _log_softmax(h[at] @ self.a["to_word"][c] + self.a["word_bias"][c])[np.arange(len(at)), y[at] % self.width]
        return out

    def score(self, texts: list[np.ndarray], end: int, lanes: int = 256, window: int = 64) -> np.ndarray:
        """Log10 probability of each whole text, a sequence of token numbers that closes with ``end``.

        Texts are dealt to lanes that run side by side, one text after another. The
        state is carried from window to window and starts anew with each text.
        """
        heap, rows = [(0, i) for i in range(lanes)], [[] for _ in range(lanes)]
        for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
            size, lane = heapq.heappop(heap)
            rows[lane].append(i)
            heapq.heappush(heap, (size + len(texts[i]), lane))
        rows = sorted((r for r in rows if r), key=lambda r: -sum(len(texts[i]) for i in r))
        sizes = np.array([sum(len(texts[i]) for i in r) for r in rows], dtype=np.int64)
        total, h = np.zeros(len(texts)), np.zeros((len(rows), self.hidden), np.float32)
        tokens = np.full((sizes.max(initial=0), len(rows)), -1, dtype=np.int32)
        owner, first = np.zeros_like(tokens), np.zeros(tokens.shape, dtype=bool)
        for lane, r in enumerate(rows):
            tokens[:sizes[lane], lane] = np.concatenate([texts[i] for i in r])
            owner[:sizes[lane], lane] = np.repeat(r, [len(texts[i]) for i in r])
            first[np.cumsum([0, *(len(texts[i]) for i in r[:-1])]), lane] = True
        for start in range(0, len(tokens), window):
            states, after = [], []
            for t in range(start, min(start + window, len(tokens))):
                live = int(np.searchsorted(-sizes, -t))
                before = np.where(first[t, :live], end, tokens[t - 1, :live])
                h = np.where(first[t, :live, None], np.float32(0), h[:live])
                h = self._step(self.a["inputs"][before], h)[0]
                states.append(h)
                after.append(live)
            y = np.concatenate([tokens[start + k, :n] for k, n in enumerate(after)])
            who = np.concatenate([owner[start + k, :n] for k, n in enumerate(after)])
            total += np.bincount(who, self.log_probabilities(np.concatenate(states), y), len(texts))
        return total / np.log(10)

    def learn(self, tokens: np.ndarray, before: np.ndarray, rate: float = 0.05, window: int = 32,
              first: np.ndarray | None = None) -> None:
        """One pass over equally long passages (time by passage), ``before`` being the token ahead of each.

        Gradients run back through at most ``window`` steps; the state is carried on,
        and starts anew at the tokens that ``first`` marks as the first of a text.
        """
        h = np.zeros((tokens.shape[1], self.hidden), np.float32)
        inputs = np.vstack([before[None], tokens[:-1]])
        kept = np.ones((*tokens.shape, 1), np.float32) if first is None else (~first[..., None]).astype(np.float32)
        for start in range(0, len(tokens), window):
            part = slice(start, start + window)
            h = self._learn_window(inputs[part], tokens[part], kept[part], h, rate)

    def _learn_window(self, x: np.ndarray, y: np.ndarray, kept: np.ndarray, h: np.ndarray, rate: float) -> np.ndarray:
        a, n, steps, states = self.a, self.hidden, [], []
        for row, keep in zip(a["inputs"][x], kept):
            h = h * keep
            out = self._step(row, h)
            steps.append((h, *out[1:]))
            h = out[0]
            states.append(h)
        states, flat = np.concatenate(states), y.ravel()
        group, parts = self._by_class(flat)
        wrong = _softmax(states @ a["to_class"] + a["class_bias"])
        wrong[np.arange(len(flat)), group] -= 1
        self.squares = self.squares or {k: np.full_like(v, 1e-3) for k, v in a.items()}
        changes = [("to_class", ..., states.T @ wrong), ("class_bias", ..., wrong.sum(axis=0))]
        back, member = wrong @ a["to_class"].T, flat % self.width
        for c, at in parts:
            mine = states[at]
            wrong = _softmax(mine @ a["to_word"][c] + a["word_bias"][c])
            wrong[np.arange(len(at)), member[at]] -= 1
            changes += [("to_word", c, mine.T @ wrong), ("word_bias", c, wrong.sum(axis=0))]
            back[at] += wrong @ a["to_word"][c].T
        back, later = back.reshape(*y.shape, n), np.zeros_like(h)
        inner_changes, outer_changes = np.empty((2, *y.shape, 3 * n), np.float32)
        for t in range(len(x) - 1, -1, -1):
            old, z, r, new, inner = steps[t]
            dh = back[t] + later
            dn = dh * (1 - z) * (1 - new * new)
            outer, da = outer_changes[t], inner_changes[t]
            outer[:, :n], outer[:, n:2 * n], outer[:, 2 * n:] = dh * (old - new) * z * (1 - z), dn * inner * r * (1 - r), dn
            da[:, :2 * n], da[:, 2 * n:] = outer[:, :2 * n], dn * r
            later = (dh * z + da @ a["state"].T) * kept[t]
        state = np.concatenate([s[0] for s in steps]).T @ inner_changes.reshape(-1, 3 * n)
        order = np.argsort(x, axis=None, kind="stable")
        used, starts = np.unique(x.ravel()[order], return_index=True)
        rows = np.add.reduceat(outer_changes.reshape(-1, 3 * n)[order], starts)
        # Only the classes and inputs that occur have a gradient; the rest stays as it is.
        for k, at, g in [*changes, ("state", ..., state), ("inputs", used, rows)]:
            self.squares[k][at] += g * g
            a[k][at] -= np.float32(rate) * g / np.sqrt(self.squares[k][at])
        return h

    def packed(self) -> bytes:
        """All arrays as 4-byte floats, one after another."""
        return b"".join(v.astype("<f4").tobytes() for v in self.a.values())

    def unpacked(self, data: bytes) -> RecurrentModel:
        """A model of this one's shape from packed arrays."""
        flat, at, out = np.frombuffer(data, dtype="<f4"), 0, {}
        for k, v in self.a.items():
            out[k] = flat[at:at + v.size].reshape(v.shape).copy()
            at += v.size
        return RecurrentModel(out)
