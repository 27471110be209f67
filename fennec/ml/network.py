"""A small feed-forward binary classifier in NumPy, used inside Spark tasks.

Inputs are a dense block (standardized numerics and one-hot indicators) and
integer indices of the embedded features; each embedded feature has a learned
table, and an index of -1 (outside the vocabulary) reads a zero vector. Hidden
layers are dense -> batch normalization -> ReLU; the output is one logit with
a sigmoid, trained on logistic loss with Adam.

Parameters live in a flat float64 vector so that partial models from many
tasks can be averaged with one weighted sum.
"""

from __future__ import annotations

import math

import numpy as np

BN_EPS = 1e-3
BN_MOMENTUM = 0.99
ADAM_B1, ADAM_B2, ADAM_EPS = 0.9, 0.999, 1e-8


def hidden_units(first_layer_size: int, num_layers: int, scale_factor: float) -> list[int]:
    """Layer i (from 0) has max(2, floor(first * scale**i)) units."""
    return [max(2, int(math.floor(first_layer_size * scale_factor ** i))) for i in range(num_layers)]


class Layout:
    """Names, shapes and offsets of every parameter inside the flat vector."""

    def __init__(self, dense_width: int, vocab_sizes: list[int], embedding_size: int, hidden: list[int]):
        self.dense_width = dense_width
        self.vocab_sizes = list(vocab_sizes)
        self.embedding_size = embedding_size
        self.hidden = list(hidden)
        shapes: list[tuple[str, tuple[int, ...]]] = []
        for i, v in enumerate(self.vocab_sizes):
            shapes.append((f"emb{i}", (v, embedding_size)))
        width = dense_width + embedding_size * len(self.vocab_sizes)
        for i, h in enumerate(self.hidden):
            shapes += [(f"W{i}", (width, h)), (f"b{i}", (h,)), (f"g{i}", (h,)), (f"be{i}", (h,)),
                       (f"rm{i}", (h,)), (f"rv{i}", (h,))]
            width = h
        shapes += [("Wo", (width, 1)), ("bo", (1,))]
        self.shapes = shapes
        self.offsets: dict[str, tuple[int, tuple[int, ...]]] = {}
        pos = 0
        for name, shape in shapes:
            self.offsets[name] = (pos, shape)
            pos += int(np.prod(shape))
        self.size = pos

    def view(self, flat: np.ndarray) -> dict[str, np.ndarray]:
        return {n: flat[o:o + int(np.prod(s))].reshape(s) for n, (o, s) in self.offsets.items()}

    def running_stats_mask(self) -> np.ndarray:
        """True for batch-normalization running statistics (not trained by gradients)."""
        mask = np.zeros(self.size, dtype=bool)
        for name, (o, s) in self.offsets.items():
            if name.startswith("rm") or name.startswith("rv"):
                mask[o:o + int(np.prod(s))] = True
        return mask


def init_params(layout: Layout, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    flat = np.zeros(layout.size)
    p = layout.view(flat)
    for i in range(len(layout.vocab_sizes)):
        p[f"emb{i}"][...] = rng.normal(0.0, 1.0 / math.sqrt(layout.embedding_size), p[f"emb{i}"].shape)
    for i in range(len(layout.hidden)):
        fan_in, fan_out = p[f"W{i}"].shape
        lim = math.sqrt(6.0 / (fan_in + fan_out))
        p[f"W{i}"][...] = rng.uniform(-lim, lim, (fan_in, fan_out))
        p[f"g{i}"][...] = 1.0
        p[f"rv{i}"][...] = 1.0
    fan_in = p["Wo"].shape[0]
    lim = math.sqrt(6.0 / (fan_in + 1))
    p["Wo"][...] = rng.uniform(-lim, lim, (fan_in, 1))
    return flat


def _inputs(layout: Layout, p: dict, dense: np.ndarray, idx: np.ndarray) -> np.ndarray:
    parts = [dense]
    for i in range(len(layout.vocab_sizes)):
        col = idx[:, i]
        vec = np.zeros((dense.shape[0], layout.embedding_size))
        ok = col >= 0
        vec[ok] = p[f"emb{i}"][col[ok]]
        parts.append(vec)
    return np.concatenate(parts, axis=1)


def _weighted(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted sums of the inputs (one row each) for every output, added up in the same order for any number of rows."""
    out = np.zeros((weights.shape[1], inputs.shape[1]))
    for x, w in zip(inputs, weights):
        out += w[:, None] * x
    return out


def predict(layout: Layout, flat: np.ndarray, dense: np.ndarray, idx: np.ndarray) -> np.ndarray:
    """Probability of the positive class, with batch-normalization running statistics.

    It depends on the row alone, to the last bit, not on the rows scored with it; the rounding
    of matrix products does depend on their size.
    """
    p = {name: x if name.startswith(("emb", "W")) else x[:, None] for name, x in layout.view(flat).items()}
    a = np.ascontiguousarray(_inputs(layout, p, dense, idx).T)
    for i in range(len(layout.hidden)):
        z = _weighted(a, p[f"W{i}"]) + p[f"b{i}"]
        zhat = (z - p[f"rm{i}"]) / np.sqrt(p[f"rv{i}"] + BN_EPS)
        a = np.maximum(p[f"g{i}"] * zhat + p[f"be{i}"], 0.0)
    logit = (_weighted(a, p["Wo"]) + p["bo"])[0]
    return 1.0 / (1.0 + np.exp(-logit))


def loss_and_grad(layout: Layout, flat: np.ndarray, dense: np.ndarray, idx: np.ndarray,
                  y: np.ndarray) -> tuple[float, np.ndarray, dict[str, tuple[np.ndarray, np.ndarray]]]:
    """Mean logistic loss of one mini-batch, its gradient, and the batch statistics per layer."""
    p = layout.view(flat)
    grad = np.zeros_like(flat)
    g = layout.view(grad)
    n = dense.shape[0]
    a0 = _inputs(layout, p, dense, idx)
    cache = []
    stats = {}
    a = a0
    for i in range(len(layout.hidden)):
        z = a @ p[f"W{i}"] + p[f"b{i}"]
        mu, var = z.mean(axis=0), z.var(axis=0)
        inv = 1.0 / np.sqrt(var + BN_EPS)
        zhat = (z - mu) * inv
        out = p[f"g{i}"] * zhat + p[f"be{i}"]
        cache.append((a, zhat, inv, out))
        stats[str(i)] = (mu, var)
        a = np.maximum(out, 0.0)
    logit = (a @ p["Wo"] + p["bo"])[:, 0]
    prob = 1.0 / (1.0 + np.exp(-logit))
    eps = 1e-12
    loss = float(-np.mean(y * np.log(prob + eps) + (1 - y) * np.log(1 - prob + eps)))
    dlogit = ((prob - y) / n)[:, None]
    g["Wo"][...] = a.T @ dlogit
    g["bo"][...] = dlogit.sum(axis=0)
    da = dlogit @ p["Wo"].T
    for i in reversed(range(len(layout.hidden))):
        a_prev, zhat, inv, out = cache[i]
        dy = da * (out > 0)
        g[f"g{i}"][...] = (dy * zhat).sum(axis=0)
        g[f"be{i}"][...] = dy.sum(axis=0)
        dzhat = dy * p[f"g{i}"]
        dz = inv / n * (n * dzhat - dzhat.sum(axis=0) - zhat * (dzhat * zhat).sum(axis=0))
        g[f"W{i}"][...] = a_prev.T @ dz
        g[f"b{i}"][...] = dz.sum(axis=0)
        da = dz @ p[f"W{i}"].T
    off = layout.dense_width
    for i in range(len(layout.vocab_sizes)):
        part = da[:, off:off + layout.embedding_size]
        col = idx[:, i]
        ok = col >= 0
        np.add.at(g[f"emb{i}"], col[ok], part[ok])
        off += layout.embedding_size
    return loss, grad, stats


def adam_update(flat: np.ndarray, grad: np.ndarray, m: np.ndarray, v: np.ndarray, t: int,
                lr: float, frozen: np.ndarray) -> None:
    """One Adam step in place; ``frozen`` entries are left alone."""
    grad = np.where(frozen, 0.0, grad)
    m *= ADAM_B1
    m += (1 - ADAM_B1) * grad
    v *= ADAM_B2
    v += (1 - ADAM_B2) * grad * grad
    mhat = m / (1 - ADAM_B1 ** t)
    vhat = v / (1 - ADAM_B2 ** t)
    step = lr * mhat / (np.sqrt(vhat) + ADAM_EPS)
    flat -= np.where(frozen, 0.0, step)


def update_running_stats(layout: Layout, flat: np.ndarray, stats: dict) -> None:
    p = layout.view(flat)
    for i, (mu, var) in stats.items():
        p[f"rm{i}"][...] = BN_MOMENTUM * p[f"rm{i}"] + (1 - BN_MOMENTUM) * mu
        p[f"rv{i}"][...] = BN_MOMENTUM * p[f"rv{i}"] + (1 - BN_MOMENTUM) * var
