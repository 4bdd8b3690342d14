"""Logistic context mixing for predicting the bits of a word, run within a single task.

1. Each hashed context, combined with the current byte's bit prefix, counts the zeros and ones that
   follow it.
2. A mixer computes a weighted sum of the predictors' log-odds. A gate selects the weights by the
   frequency of the longer contexts, so the mixer learns when they are reliable.
3. An adaptive probability map, interpolated between knots, corrects the mixer's output.

The mixer and map are trained online by mini-batch gradient descent on their log loss. See
Mahoney, "Adaptive Weighing of Context Models for Lossless Data Compression" (2005).
"""

from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendlake.llm.arrays import distinct, distinct_sorted, expand_ranges, run_starts
from lendlake.llm.lm_words import ORDERS, PHASES, build_byte_events

PREDICTORS = len(ORDERS) + 1
# Two quantized counts (levels) per bit of a byte: the same bit and the opposite bit in its context.
EVIDENCE_DTYPE = np.dtype("V16")

# A level is a count quantized to one byte: exact up to 32, then five levels per doubling.
_EXACT_LEVELS, _LEVELS_PER_DOUBLING = 32, 5
_LEVEL_EXPONENTS = np.arange(256 - _EXACT_LEVELS) / _LEVELS_PER_DOUBLING
_LEVEL_COUNTS = np.append(
    np.arange(_EXACT_LEVELS), _EXACT_LEVELS * 2**_LEVEL_EXPONENTS
).astype(np.float32)

# For each bit of each byte: its tree node (a leading 1 plus the bit prefix) and its sign (1 or -1).
_BIT_TREE_PATHS = (np.arange(256)[:, None] + 256) >> np.arange(8, -1, -1)
_NODES = _BIT_TREE_PATHS[:, :-1].copy()
_SIGNS = (_BIT_TREE_PATHS[:, 1:] % 2 * 2 - 1).astype(np.float32)

_PRIOR = 0.2
_LONG_LEVELS, _MIDDLE_LEVELS = 12, 4
_MIDDLE_ORDER_INDEX = ORDERS.index(4)
_KNOTS = 25
_FIRST_KNOTS = _NODES * _KNOTS
_MIXER_RATE, _MAP_RATE = 0.08, 0.03
_BYTES_PER_UPDATE = 512
_BYTES_PER_STEP = 1_024


class Weights(NamedTuple):
    """Trainable parameters: mixer weights by gate, and corrections by bit-tree node and knot."""

    mixer: np.ndarray
    corrections: np.ndarray

    @classmethod
    def untrained(cls) -> "Weights":
        """Initialize with zero corrections, weighting the longest context by its frequency."""
        context_counts = 2.0 ** np.arange(_LONG_LEVELS) - 1
        confidence = (context_counts / (context_counts + 16))[:, None]
        mixer = np.empty((PREDICTORS, PHASES, _LONG_LEVELS, _MIDDLE_LEVELS))
        mixer[:-1], mixer[-1] = (1 - confidence) / (PREDICTORS - 1), confidence
        return cls.from_vector(np.append(mixer, np.zeros(256 * _KNOTS)))

    @classmethod
    def from_vector(cls, vector: np.ndarray) -> "Weights":
        mixer, corrections = np.split(vector.astype(np.float32), [-256 * _KNOTS])
        return cls(mixer.reshape(PREDICTORS, -1), corrections)

    def vector(self) -> np.ndarray:
        return np.append(self.mixer, self.corrections)


class _Prediction(NamedTuple):
    """Outputs and intermediate values of the forward pass for a batch of bits.

    `mixed` and `refined` are the log-odds of a 1 before and after correction. `inputs` are the
    log-odds of the observed bit; multiplying by `signs` gives the log-odds of a 1.
    """

    signs: np.ndarray
    inputs: np.ndarray
    gate: np.ndarray
    mixed: np.ndarray
    knot: np.ndarray
    beyond_knot: np.ndarray
    refined: np.ndarray


def sum_evidence(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Aggregate counts into an `EVIDENCE_DTYPE` record for each (context hash, byte) key.

    The input must include all counts for the keys' contexts.
    """
    nodes, inverse = np.unique(keys, return_inverse=True)
    totals = np.bincount(inverse, counts)
    levels = np.empty((len(nodes), 8, 2), np.uint8)
    node_idx = np.arange(len(nodes))
    for bit in reversed(range(8)):
        nodes = nodes >> 1
        is_left_sibling = np.append(nodes[:-1] == nodes[1:], False)
        left_idx = np.flatnonzero(is_left_sibling)
        same = _quantize_counts(totals)
        opposite = np.zeros_like(same)
        opposite[left_idx], opposite[left_idx + 1] = same[left_idx + 1], same[left_idx]
        levels[:, bit, 0], levels[:, bit, 1] = same.take(node_idx), opposite.take(
            node_idx
        )
        totals[left_idx + 1] += totals[left_idx]
        node_idx = (np.cumsum(~is_left_sibling) - ~is_left_sibling).take(node_idx)
        nodes = nodes[~is_left_sibling]
        totals = totals[~is_left_sibling]
    return levels.ravel().view(EVIDENCE_DTYPE).take(inverse)


class ByteContexts:
    """The bytes of a batch of words and their distinct `keys`, packed as (context hash, byte)."""

    def __init__(self, words: pa.Array):
        self.word, self.byte, self.phase, contexts = build_byte_events(words)
        self.which = np.empty((PREDICTORS, len(self.byte)), np.int32)
        keys = []
        for predictor, (key_idx, hashes) in enumerate(zip(self.which, contexts)):
            # Long contexts rarely repeat, so sort them; a hash table would be many times their size.
            factorize = distinct if predictor < _MIDDLE_ORDER_INDEX else distinct_sorted
            unique_keys, inverse = factorize(hashes << 8 | self.byte)
            key_idx[:] = inverse + sum(map(len, keys))
            keys.append(unique_keys)
        self.keys = np.concatenate(keys)

    def key_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Count the occurrences of each key, weighted by `word_counts`."""
        counts = np.zeros(len(self.keys), np.int64)
        byte_counts = word_counts[self.word]
        for key_idx in self.which:
            np.add.at(counts, key_idx, byte_counts)
        return counts

    def bits(self, evidence: np.ndarray, weights: Weights) -> np.ndarray:
        """Return each word's code length in bits under the model."""
        loss = np.empty(len(self.byte))
        for start in range(0, len(loss), _BYTES_PER_STEP):
            batch = slice(start, start + _BYTES_PER_STEP)
            pred = self._predict(batch, evidence, weights, own=0)
            odds_against = np.exp(-pred.refined * pred.signs, dtype=np.float64)
            loss[batch] = np.log2(np.prod(1 + odds_against.reshape(-1, 8), axis=1))
        return np.bincount(self.word, loss)

    def learn_online(self, word_counts: np.ndarray, evidence: np.ndarray) -> Weights:
        """Train the weights on the shuffled words with mini-batch AdaGrad.

        A frequent word's count is split across several samples so that it cannot dominate an
        update. The evidence already includes the training bits, so predictions use leave-one-out
        counts; otherwise the mixer would overfit to contexts seen only once.
        """
        repeats = np.ceil(word_counts / word_counts[word_counts > 0].mean()).astype(
            np.int64
        )
        samples = np.random.default_rng(0).permutation(
            np.repeat(np.arange(len(repeats)), repeats)
        )
        sample_weights = (word_counts[samples] / repeats[samples]).astype(np.float32)
        sample_idx, byte_idx = expand_ranges(
            run_starts(self.word)[samples], np.bincount(self.word)[samples]
        )

        weights = Weights.untrained()
        grad_sq_sums = [
            np.full(params.size, sample_weights.mean() ** 2) for params in weights
        ]
        for start in range(0, len(byte_idx), _BYTES_PER_UPDATE):
            batch = slice(start, start + _BYTES_PER_UPDATE)
            pred = self._predict(byte_idx[batch], evidence, weights, own=1)
            gradients = _gradients(
                pred, np.repeat(sample_weights[sample_idx[batch]], 8), weights
            )
            updates = zip(weights, gradients, grad_sq_sums, (_MIXER_RATE, _MAP_RATE))
            for params, gradient, grad_sq_sum, learning_rate in updates:
                gradient = gradient.astype(np.float32)
                grad_sq_sum += gradient**2
                params -= (learning_rate * gradient / np.sqrt(grad_sq_sum)).reshape(
                    params.shape
                )
        return weights

    def _predict(
        self,
        byte_idx: slice | np.ndarray,
        evidence: np.ndarray,
        weights: Weights,
        own: int,
    ) -> _Prediction:
        """Run the forward pass for the bytes selected by `byte_idx`.

        Arrays are laid out as [predictor, bit], since NumPy is fast only along a long axis.
        """
        log_odds, long_gates, middle_gates = _build_level_lookups(own)
        levels = evidence.take(self.which[:, byte_idx]).view("<u2").astype(np.intp)
        byte = self.byte[byte_idx]
        inputs = log_odds.take(levels, mode="wrap")
        signs = _SIGNS.take(byte, axis=0).ravel()

        gate = np.repeat(self.phase[byte_idx] * (_LONG_LEVELS * _MIDDLE_LEVELS), 8)
        gate += long_gates.take(levels[-1]) + middle_gates.take(
            levels[_MIDDLE_ORDER_INDEX]
        )
        gated_weights = weights.mixer.take(gate, axis=1, mode="wrap")
        mixed = np.einsum("pb,pb->b", inputs, gated_weights) * signs

        knot_position = np.clip(mixed + _KNOTS // 2, 0, _KNOTS - 1.001)
        knot_offset = np.floor(knot_position)
        knot = _FIRST_KNOTS.take(byte, axis=0).ravel() + knot_offset.astype(np.intp)
        lower = weights.corrections.take(knot)
        upper = weights.corrections[1:].take(knot)
        fraction = knot_position - knot_offset
        refined = mixed + lower + (upper - lower) * fraction
        return _Prediction(signs, inputs, gate, mixed, knot, fraction, refined)


@cache
def _build_level_lookups(own: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables indexed by level pair, excluding `own` occurrences of the observed bit.

    Returns the observed bit's log-odds and the gate offsets for the longest and middle contexts.
    """
    same = _LEVEL_COUNTS - own
    opposite = _LEVEL_COUNTS[:, None]
    log_odds = np.log((np.maximum(same, 0) + _PRIOR) / (opposite + _PRIOR)).ravel()
    count_exponent = np.frexp(same + opposite)[1].ravel().astype(np.uint8)
    long_gates = np.minimum(count_exponent, _LONG_LEVELS - 1) * _MIDDLE_LEVELS
    return (
        log_odds,
        long_gates,
        np.minimum((count_exponent + 2) // 3, _MIDDLE_LEVELS - 1),
    )


def _quantize_counts(counts: np.ndarray) -> np.ndarray:
    levels = np.minimum(counts, _EXACT_LEVELS)
    large_idx = np.flatnonzero(counts > _EXACT_LEVELS)
    levels[large_idx] += np.rint(
        _LEVELS_PER_DOUBLING * np.log2(counts[large_idx] / _EXACT_LEVELS)
    )
    return np.minimum(levels, 255).astype(np.uint8)


def _gradients(
    pred: _Prediction, sample_weights: np.ndarray, weights: Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return flat gradients for the mixer and the probability map, each from its own loss."""
    mixer_error, map_error = (
        (np.tanh(logit / 2) - pred.signs) * sample_weights / 2
        for logit in (pred.mixed, pred.refined)
    )
    n_gates = weights.mixer.shape[1]
    bit_grads = mixer_error * pred.signs * pred.inputs
    mixer_grads = [np.bincount(pred.gate, grad, n_gates) for grad in bit_grads]
    knots = np.append(pred.knot, pred.knot + 1)
    knot_grads = np.append(
        map_error * (1 - pred.beyond_knot), map_error * pred.beyond_knot
    )
    return np.concatenate(mixer_grads), np.bincount(
        knots, knot_grads, weights.corrections.size
    )
