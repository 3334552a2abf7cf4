"""A small stacked LSTM with a dense output, forward and backward in NumPy.

This is the per-task kernel behind training and scoring; Spark partitions the
windows and each task runs it over an Arrow batch.  Gates are laid out in the
last dimension in the order input, forget, cell, output.  Initialisation
follows the usual defaults: Glorot-uniform input kernels, orthogonal recurrent
kernels, zero biases with the forget-gate bias at 1.  Optimiser: Adam with
beta1 0.9, beta2 0.999, epsilon 1e-7.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import islice

import numpy as np

ADAM_BETA1, ADAM_BETA2, ADAM_EPS = 0.9, 0.999, 1e-7
DEFAULT_LEARNING_RATE = 1e-3
# Windows per forward pass when scoring; bounds task memory whatever the bucket size, and keeps a step's values in the processor's cache.
PREDICT_BATCH = 256
# Terms summed by one matrix product of the weights' gradients; longer products are slower.
PRODUCT_LENGTH = 384
# Matrix products are fastest if the number of windows is a multiple of this.
FULL_WIDTH = 16


@dataclass
class Network:
    """Weights of ``len(layers)`` LSTM layers (kernel, recurrent_kernel, bias) and a dense head."""

    layers: list  # [(K [d_in, 4u], U [u, 4u], b [4u])]
    dense_kernel: np.ndarray  # [u, 1]
    dense_bias: np.ndarray  # [1]

    @property
    def units(self) -> int:
        return self.layers[0][1].shape[0]

    def arrays(self) -> list[np.ndarray]:
        out = []
        for k, u, b in self.layers:
            out += [k, u, b]
        return out + [self.dense_kernel, self.dense_bias]

    def copy(self) -> "Network":
        return Network([(k.copy(), u.copy(), b.copy()) for k, u, b in self.layers], self.dense_kernel.copy(),
                       self.dense_bias.copy())

    def astype(self, dtype) -> "Network":
        """The same weights in another float type."""
        return Network([(k.astype(dtype), u.astype(dtype), b.astype(dtype)) for k, u, b in self.layers],
                       self.dense_kernel.astype(dtype), self.dense_bias.astype(dtype))

    def tensor_rows(self) -> list[tuple[int, str, list[int], np.ndarray]]:
        """(layer, tensor, shape, row-major values) for storage."""
        rows = []
        for i, (k, u, b) in enumerate(self.layers):
            rows += [(i, "kernel", list(k.shape), k), (i, "recurrent_kernel", list(u.shape), u),
                     (i, "bias", list(b.shape), b)]
        n = len(self.layers)
        rows += [(n, "dense_kernel", list(self.dense_kernel.shape), self.dense_kernel),
                 (n, "dense_bias", list(self.dense_bias.shape), self.dense_bias)]
        return rows

    @staticmethod
    def from_tensor_rows(rows) -> "Network":
        """Rebuild from (layer, tensor, shape, values) rows."""
        by = {}
        for layer, tensor, shape, values in rows:
            by[(int(layer), tensor)] = np.asarray(values, dtype=np.float64).reshape([int(s) for s in shape])
        n = max(layer for layer, t in by if t.startswith("dense"))
        layers = [(by[(i, "kernel")], by[(i, "recurrent_kernel")], by[(i, "bias")]) for i in range(n)]
        return Network(layers, by[(n, "dense_kernel")], by[(n, "dense_bias")])


def _glorot(rng, shape):
    limit = np.sqrt(6.0 / (shape[0] + shape[1]))
    return rng.uniform(-limit, limit, size=shape)


def _orthogonal(rng, rows, cols):
    a = rng.normal(size=(max(rows, cols), min(rows, cols)))
    q, r = np.linalg.qr(a)
    q = q * np.sign(np.diag(r))
    return q if rows >= cols else q.T


def init_network(units: int, num_layers: int, seed: int, input_dim: int = 1) -> Network:
    rng = np.random.default_rng(seed)
    layers = []
    d = input_dim
    for _ in range(num_layers):
        k = _glorot(rng, (d, 4 * units))
        u = _orthogonal(rng, units, 4 * units)
        b = np.zeros(4 * units)
        b[units:2 * units] = 1.0
        layers.append((k, u, b))
        d = units
    return Network(layers, _glorot(rng, (units, 1)), np.zeros(1))


def _joined(layer) -> np.ndarray:
    """One matrix [u + d_in + 1, 4u] for the state, the input and a constant 1 of a layer.

    Logistic gates are halved, as the logistic function of z is (1 + tanh(z / 2)) / 2: so one tanh serves all gates.
    """
    k, u, b = layer
    n = len(u)
    joined = np.concatenate([u, k, b[None]])
    joined[:, :2 * n] *= 0.5
    joined[:, 3 * n:] *= 0.5
    return joined


def forward(net: Network, x: np.ndarray, dropout: float = 0.0, rng=None, keep_cache: bool = False, spare=None, count: int | None = None):
    """x [B, T] or [B, T, 1] -> predictions [B]; with a cache for ``backward`` when asked.

    Arrays inside are [T, values, B], so that every gate of a step is one block of memory.  ``spare`` is a cache of
    the same network that is no longer needed; if the batches are alike in shape, its memory is used again.  With
    ``count``, dropout applies to the first windows only, as the others just fill up the batch.
    """
    dtype = net.dense_kernel.dtype
    seq = x.reshape(x.shape[0], x.shape[1], -1).astype(dtype).transpose(1, 2, 0)
    steps, _, bsz = seq.shape
    caches = []
    again = keep_cache and spare is not None and (len(spare[0][0][1]), spare[1].shape[-1]) == (steps, bsz)
    for number, layer in enumerate(net.layers):
        n = len(layer[1])
        weights = np.ascontiguousarray(_joined(layer).T)
        if again:
            inputs, gates, cells, squashed, _ = spare[0][number]
        else:
            # state before each step, input, 1
            inputs = np.ones((steps + 1, weights.shape[1], bsz), dtype)
            inputs[0, :n] = 0.0
            kept = steps if keep_cache else 1
            gates, cells, squashed = np.empty((kept, 4 * n, bsz), dtype), np.zeros((kept + 1, n, bsz), dtype), np.empty((kept, n, bsz), dtype)
        inputs[:-1, n:-1] = seq
        for t in range(steps):
            at, after = (t, t + 1) if keep_cache else (0, 0)
            act, c, tc = gates[at], cells[after], squashed[at]
            np.tanh(np.matmul(weights, inputs[t], out=act), out=act)
            for logistic in (act[:2 * n], act[3 * n:]):
                logistic *= 0.5
                logistic += 0.5
            np.multiply(act[n:2 * n], cells[at], out=c)
            c += np.multiply(act[:n], act[2 * n:3 * n], out=tc)
            np.multiply(act[3 * n:], np.tanh(c, out=tc), out=inputs[t + 1, :n])
        seq, mask = inputs[1:, :n], None
        if dropout > 0.0 and rng is not None:
            drawn, kept = count or bsz, np.ones((steps, n, bsz), bool)
            kept[..., :drawn] = (rng.random((drawn, steps, n)) >= dropout).transpose(1, 2, 0)
            mask = kept * dtype.type(1.0 / (1.0 - dropout))
            seq = seq * mask
        if keep_cache:
            caches.append((inputs, gates, cells, squashed, mask))
    top = seq[-1]
    y = net.dense_kernel[:, 0] @ top + net.dense_bias[0]
    return (y, (caches, top)) if keep_cache else y


def backward(net: Network, cache, dy: np.ndarray) -> list[np.ndarray]:
    """Gradients of the loss w.r.t. every array of ``net.arrays()``, given dL/dy [B].

    Gradients take the place of the gates in the cache, so it serves once.
    """
    caches, top = cache
    grads = [(top @ dy)[:, None], np.array([dy.sum()], top.dtype)]
    d_out = np.zeros((len(caches[-1][1]), *top.shape), top.dtype)
    d_out[-1] = net.dense_kernel * dy
    for (k, u, _), (inputs, gates, cells, squashed, mask) in zip(reversed(net.layers), reversed(caches)):
        steps, (n, bsz) = len(gates), cells.shape[1:]
        if mask is not None:
            d_out *= mask
        back = np.concatenate([u, k])
        d_in = np.empty((steps, len(k), bsz), top.dtype)
        d_both = np.zeros((len(back), bsz), top.dtype)  # for the state before a step, and for its input
        dc, part, rest = np.zeros((3, n, bsz), top.dtype)
        for t in range(steps - 1, -1, -1):
            i, f, g, o = gates[t].reshape(4, n, bsz)
            tc, dh = squashed[t], d_out[t]
            dh += d_both[:n]
            # dc += dh * o * (1 - tc^2)
            np.subtract(1.0, np.multiply(tc, tc, out=part), out=part)
            part *= o
            part *= dh
            dc += part
            # o: dh * tc * o * (1 - o)
            dh *= tc
            dh *= o
            np.multiply(dh, np.subtract(1.0, o, out=part), out=o)
            # g: dc * i * (1 - g^2), and i: dc * g * i * (1 - i)
            np.multiply(dc, i, out=rest)
            np.subtract(1.0, i, out=i)
            i *= rest
            i *= g
            np.subtract(1.0, np.multiply(g, g, out=part), out=part)
            np.multiply(rest, part, out=g)
            # f: dc * c * f * (1 - f), where c is the cell before the step; dc * f is passed on to it
            dc *= f
            np.subtract(1.0, f, out=f)
            f *= dc
            f *= cells[t]
            np.matmul(back, gates[t], out=d_both)
            d_in[t] = d_both[n:]
        d_joined = np.zeros((inputs.shape[1], 4 * n), top.dtype)
        span = max(1, PRODUCT_LENGTH // bsz)
        for t in range(0, steps, span):
            seen, dz = (a[t:min(t + span, steps)].transpose(1, 0, 2).reshape(a.shape[1], -1) for a in (inputs, gates))
            d_joined += seen @ dz.T
        grads = [d_joined[n:-1], d_joined[:n], d_joined[-1], *grads]
        d_out = d_in
    return grads


@dataclass
class Adam:
    learning_rate: float = DEFAULT_LEARNING_RATE
    t: int = 0
    m: list = field(default_factory=list)
    v: list = field(default_factory=list)

    def step(self, params: list[np.ndarray], grads: list[np.ndarray]) -> None:
        if not self.m:
            self.m = [np.zeros_like(p) for p in params]
            self.v = [np.zeros_like(p) for p in params]
        self.t += 1
        lr_t = self.learning_rate * np.sqrt(1 - ADAM_BETA2 ** self.t) / (1 - ADAM_BETA1 ** self.t)
        for p, g, m, v in zip(params, grads, self.m, self.v):
            m *= ADAM_BETA1
            m += (1 - ADAM_BETA1) * g
            v *= ADAM_BETA2
            v += (1 - ADAM_BETA2) * g * g
            p -= lr_t * m / (np.sqrt(v) + ADAM_EPS)


def predict_batches(net: Network, x: np.ndarray, batch_size: int = PREDICT_BATCH) -> np.ndarray:
    """``forward`` over ``batch_size`` windows at a time, so memory stays bounded for any row count."""
    if len(x) <= batch_size:
        return forward(net, x)
    return np.concatenate([forward(net, x[s:s + batch_size]) for s in range(0, len(x), batch_size)])


def training_epochs(net: Network, x: np.ndarray, y: np.ndarray, batch_size: int, learning_rate: float, dropout: float,
                    seed: int, optimizer: Adam | None = None) -> Iterator[tuple[Network, float]]:
    """Mini-batch Adam on MSE, without end: after each epoch, a copy of the network and the epoch's training loss.

    Rows are shuffled with ``seed`` each epoch.  Training runs in float32 (the
    precision weights are stored in); the copies are float64 again.
    """
    net = net.astype(np.float32)
    x = np.asarray(x, dtype=np.float32)
    y = np.asarray(y, dtype=np.float32)
    opt = optimizer or Adam(learning_rate)
    rng = np.random.default_rng(seed)
    n, cache = len(y), None
    while True:
        order = rng.permutation(n)
        total = 0.0
        for s in range(0, n, max(1, batch_size)):
            idx = order[s:s + batch_size]
            # repeats of the last window fill up the width; they count as free of error, so nothing is learned from them
            filling = -len(idx) % FULL_WIDTH
            pred, cache = forward(net, x[np.pad(idx, (0, filling), "edge")], dropout, rng, keep_cache=True, spare=cache, count=len(idx))
            err = pred[:len(idx)] - y[idx]
            total += float((err ** 2).sum())
            opt.step(net.arrays(), backward(net, cache, np.pad(2.0 * err / len(idx), (0, filling))))
        yield net.astype(np.float64), total / max(n, 1)


def fit_epochs(net: Network, x: np.ndarray, y: np.ndarray, epochs: int, *settings, **options) -> tuple[Network, list[float]]:
    """The network after a number of ``training_epochs``, and their losses."""
    losses = []
    for net, loss in islice(training_epochs(net, x, y, *settings, **options), epochs):
        losses.append(loss)
    return net, losses


def fit_until_worse(net: Network, x: np.ndarray, y: np.ndarray, held_x: np.ndarray, held_y: np.ndarray, epochs: int,
                    patience: int, *settings, **options) -> tuple[Network, int | None, list[tuple[float, float]]]:
    """Train until the error on held-out windows hasn't improved for ``patience`` epochs, or up to ``epochs``.

    Returns the network of the best epoch, that epoch's number, and the losses of every epoch on both sets of
    windows.  If no epoch had a finite held-out error, the last network is returned, and no number.
    """
    least, kept, fitted, losses = np.inf, None, net, []
    for step, (now, loss) in enumerate(islice(training_epochs(net, x, y, *settings, **options), epochs)):
        # weights are stored in single precision, which is enough for a mean error
        held = float(np.mean((predict_batches(now.astype(np.float32), held_x) - held_y) ** 2))
        losses.append((loss, held))
        if held < least:
            least, kept, fitted = held, step, now
        elif kept is None:
            fitted = now
        if step - (-1 if kept is None else kept) >= patience:
            break
    return fitted, kept, losses
