"""A gated recurrent language model in numpy: many texts in step, state carried from window to window.

Arrays of a step have one column for each text, so that numpy works along the texts.
"""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 32
# Steps of a window; the gradient doesn't reach further back.
STEPS = 32
# Lanes of texts that run in step, each one text after another; fewer in training, for more updates from the same text.
LANES = 512
TRAIN_LANES = 128
LEARNING_RATE = 0.02


class GatedModel:
    """Predicts each id of a sequence from those before it.

    The first `words` ids are words, in the order of their frequency, in classes of neighbouring ids; each of the
    `groups` ids after them stands for a class of rarer words. The probability of a word is that of its
    class times that of the word in its class.
    """

    def __init__(self, frequency: np.ndarray, words: int, groups: int, classes: int):
        self.words, self.groups = words, groups
        self.first = np.unique(np.linspace(0, words, classes + 1).astype(np.int64))
        self.classes = len(self.first) - 1
        self.class_of = np.concatenate(
            (np.repeat(np.arange(self.classes), np.diff(self.first)), self.classes + np.arange(groups))
        )
        n, total, h = words + groups, self.classes + groups, HIDDEN
        self.shapes = {
            "embed": (n, h), "input": (h, 3 * h), "gate_bias": (3 * h,), "recur": (h, 3 * h),
            "class_out": (h, total), "class_bias": (total,), "word_out": (words, h), "word_bias": (words,),
        }
        rng = np.random.default_rng(11)
        self.flat = np.zeros(sum(int(np.prod(s)) for s in self.shapes.values()), np.float32)
        p = self.views(self.flat)
        for name in ("embed", "input", "recur"):
            p[name][:] = rng.normal(0, 0.3 if name == "embed" else h**-0.5, p[name].shape)
        # Untrained, the model gives every word its frequency.
        share = np.log(np.maximum(frequency, 0.5) / np.maximum(frequency.sum(), 1.0))
        p["word_bias"][:] = share[:words]
        p["class_bias"][:] = np.log(np.bincount(self.class_of, np.exp(share), total))

    def views(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in self.shapes.items():
            size = int(np.prod(shape))
            out[name] = flat[at : at + size].reshape(shape)
            at += size
        return out

    def _predict(self, p, steps, target, grad=None):
        """Log-probability of each target, and the gradient of their negative sum by the states, one row each."""
        # Words of one class lie together.
        order = np.argsort(self.class_of[target], kind="stable")
        target, hidden = target[order], np.concatenate([step[-1].T for step in steps])[order].T
        own, at = self.class_of[target], np.arange(len(target))
        logits = p["class_out"].T @ hidden + p["class_bias"][:, None]
        log_p = _log_softmax(logits, own, at, grad is not None)
        back = None
        if grad is not None:
            grad["class_out"] += hidden @ logits.T
            grad["class_bias"] += logits.sum(axis=1)
            back = logits.T @ p["class_out"].T
        cuts = np.searchsorted(own, np.arange(self.classes + 1)).tolist()
        for c, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])):
            if i == j:
                continue
            a, b = self.first[c], self.first[c + 1]
            within = p["word_out"][a:b] @ hidden[:, i:j] + p["word_bias"][a:b, None]
            log_p[i:j] += _log_softmax(within, target[i:j] - a, at[: j - i], grad is not None)
            if grad is not None:
                grad["word_out"][a:b] += within @ hidden[:, i:j].T
                grad["word_bias"][a:b] += within.sum(axis=1)
                back[i:j] += within.T @ p["word_out"][a:b]
        given = np.empty_like(order)
        given[order] = at
        return log_p[given], None if back is None else back[given]

    def train(self, texts: list[np.ndarray]) -> None:
        """Learns from the whole texts, window by window; each text keeps its state to its end."""
        self.run(texts, train=True)

    def run(self, texts: list[np.ndarray], train: bool = False) -> np.ndarray:
        """Natural log-probability of each whole text; with `train`, learns from each window after scoring it."""
        width = TRAIN_LANES if train else LANES
        lanes, length = _fill_lanes([len(t) for t in texts], width)
        order = np.array([i for lane in lanes for i in lane], np.int64)
        sizes = np.array([len(texts[i]) for i in order], np.int64)
        flat = np.concatenate([texts[i] for i in order] or [np.zeros(0, np.int64)])
        # A text starts from an empty state, with id 0 before its first word.
        opens = (np.cumsum(sizes) - sizes)[sizes > 0]
        before = np.roll(flat, 1)
        before[opens] = 0
        carries = np.ones(len(flat), np.float32)
        carries[opens] = 0
        found = np.zeros(len(flat), np.float32)
        start = np.cumsum(length) - length
        state = np.zeros((HIDDEN, len(lanes)), np.float32)
        moments = np.zeros((2, len(self.flat)), np.float32) if train else None
        p = self.views(self.flat)
        for window, begin in enumerate(range(0, int(length.max(initial=0)), STEPS)):
            # Lanes still running at each step; the longest come first.
            running = np.searchsorted(-length, -np.arange(begin, min(begin + STEPS, int(length[0]))), side="left")
            step, lane = np.nonzero(np.arange(len(lanes)) < running[:, None])
            cuts = np.cumsum([0, *running]).tolist()
            at = start[lane] + begin + step
            steps = self._read(p, before[at], carries[at], cuts, state)
            grad_flat = np.zeros_like(self.flat) if train else None
            grad = self.views(grad_flat) if train else None
            found[at], back = self._predict(p, steps, flat[at], grad)
            if train:
                self._through_time(p, grad, before[at], carries[at], cuts, steps, back)
                # Each word weighs the same, however few lanes are still running.
                grad_flat /= len(at)
                self._update(grad_flat, moments, window + 1, len(at) / (TRAIN_LANES * STEPS))
        return np.bincount(np.repeat(order, sizes), found, len(texts))

    def _read(self, p, before, carries, cuts, state) -> list[tuple[np.ndarray, ...]]:
        """Takes the words `before` into `state`, step by step; what each step saw and made of it.

        The state after a word predicts the next one. `carries` is 0 where a text starts, else 1.
        """
        h = HIDDEN
        x = p["input"].T @ p["embed"][before].T + p["gate_bias"][:, None]
        steps = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            old = state[:, : b - a] * carries[a:b]
            u = p["recur"].T @ old
            # The logistic function, as a hyperbolic tangent that can't overflow.
            gates = x[: 2 * h, a:b] + u[: 2 * h]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            keep, reset, recalled = gates[:h], gates[h:], u[2 * h :]
            new = reset * recalled
            new += x[2 * h :, a:b]
            np.tanh(new, out=new)
            hidden = old - new
            hidden *= keep
            hidden += new
            state[:, : b - a] = hidden
            steps.append((old, keep, reset, recalled, new, hidden))
        return steps

    def _through_time(self, p, grad, before, carries, cuts, steps, back) -> None:
        """Adds the gradient of a window's steps, given that by their states, `back`."""
        h = HIDDEN
        into_x, into_u = [], []
        carried = np.zeros((h, 0), np.float32)
        for (old, keep, reset, recalled, new, _), a, b in zip(steps[::-1], cuts[-2::-1], cuts[:0:-1]):
            d = back[a:b].T.copy(order="C")
            d[:, : carried.shape[1]] += carried
            d_u = np.empty((3 * h, b - a), np.float32)
            by_keep, by_reset, by_recalled = d_u[:h], d_u[h : 2 * h], d_u[2 * h :]
            d_new = 1 - keep
            d_new *= d
            np.subtract(old, new, out=by_keep)
            by_keep *= keep
            by_keep *= d_new
            d_new *= 1 - new * new
            np.multiply(d_new, reset, out=by_recalled)
            np.subtract(1, reset, out=by_reset)
            by_reset *= by_recalled
            by_reset *= recalled
            carried = p["recur"] @ d_u
            d *= keep
            carried += d
            carried *= carries[a:b]
            into_x.append(d_new)
            into_u.append(d_u)
        d_u = np.concatenate(into_u[::-1], axis=1)
        d_x = np.concatenate((d_u[: 2 * h], np.concatenate(into_x[::-1], axis=1)))
        grad["recur"] += np.concatenate([step[0] for step in steps], axis=1) @ d_u.T
        grad["input"] += p["embed"][before].T @ d_x.T
        grad["gate_bias"] += d_x.sum(axis=1)
        # Equal words lie together, so that each adds up at once.
        order = np.argsort(before, kind="stable")
        words, first = np.unique(before[order], return_index=True)
        grad["embed"][words] += np.add.reduceat((d_x.T @ p["input"].T)[order], first, axis=0)

    def _update(self, gradient, moments, updates: int, share: float) -> None:
        """One step of Adam, shortened to `share`."""
        first, second = moments
        first *= 0.9
        first += 0.1 * gradient
        gradient *= gradient
        gradient *= 0.01
        second *= 0.99
        second += gradient
        scale = share * LEARNING_RATE * (1 - 0.99**updates) ** 0.5 / (1 - 0.9**updates)
        root = np.sqrt(second, out=gradient)
        root += 1e-8
        np.divide(first, root, out=root)
        root *= scale
        self.flat -= root


def _fill_lanes(sizes: list[int], width: int) -> tuple[list[list[int]], np.ndarray]:
    """Shares texts among at most `width` lanes of nearly equal length; the lanes, longest first, and their lengths."""
    free = [(0, lane) for lane in range(min(width, len(sizes)))]
    lanes: list[list[int]] = [[] for _ in free]
    for i in np.argsort(-np.array(sizes), kind="stable").tolist():
        held, lane = free[0]
        lanes[lane].append(i)
        heapq.heapreplace(free, (held + sizes[i], lane))
    free.sort(key=lambda lane: -lane[0])
    # Long and short texts mix, so that the last updates don't come from short ones alone.
    rng = np.random.default_rng(len(sizes))
    return [rng.permutation(lanes[lane]).tolist() for _, lane in free], np.array([held for held, _ in free], np.int64)


def _log_softmax(logits: np.ndarray, row: np.ndarray, column: np.ndarray, slope: bool) -> np.ndarray:
    """Log-probability of one row in each column; with `slope`, `logits` become the gradient of the negative sum."""
    logits -= logits.max(axis=0)
    chosen = logits[row, column]
    np.exp(logits, out=logits)
    total = logits.sum(axis=0)
    if slope:
        logits /= total
        logits[row, column] -= 1
    return chosen - np.log(total)
