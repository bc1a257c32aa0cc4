"""Bit predictors over contexts, mixed by gated logistic weights.

A text is predicted byte by byte and bit by bit.  For every bit, predictors
look up how often it was 0 or 1 after the last one to five bytes.  A logistic
mixer combines them; which weights it uses depends on how much the longer
contexts have seen.  A last table corrects the mixed probability by what has
actually followed such probabilities.

All of this depends on a byte and the five before it, a *gram*.  Grams are
numbers whose lowest byte is the one to predict; a corpus has few distinct
ones, so counting, learning and scoring work on each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PREDICTORS = 5
GATES, CELLS = 81, 41
# Bytes turned into grams at once.
SPAN = 1 << 18
# Stands before a text; no text has it once its words are joined by spaces.
START = b"\x0a"
# Classes of how often a context was seen; from 127 times on it is the last one.
_CLASSES = np.log2(np.arange(128) + 1).astype(np.int64) + 1
_CLASSES[0] = 0


def grams(text: bytes) -> np.ndarray:
    """A gram for every byte of a text."""
    data = np.frombuffer(START * PREDICTORS + text, np.uint8)
    out = np.empty(len(text), np.uint64)
    for at in range(0, len(out), SPAN):
        part = data[at:at + SPAN + PREDICTORS].astype(np.uint64)
        own = out[at:at + SPAN]
        own[:] = part[PREDICTORS:]
        for back in range(1, PREDICTORS + 1):
            own |= part[PREDICTORS - back:len(part) - back] << np.uint64(8 * back)
    return out


class Follows:
    """How often each byte followed each context of ``length`` bytes.

    Bytes after a context that begin with the same bits are neighbours in the
    order of the grams, so what followed is a difference of running sums.
    """

    def __init__(self, found: np.ndarray, counts: np.ndarray, length: int):
        self.mask = np.uint64((1 << 8 * (length + 1)) - 1)
        keys = found & self.mask
        order = np.argsort(keys)
        self.keys, self.sums = keys[order], np.append(0, np.cumsum(counts[order]))

    def along(self, found: np.ndarray) -> np.ndarray:
        """For each gram: how often its context came, followed by 0 to 8 bits of its byte."""
        out = np.empty((9, len(found)), np.int64)
        for i in range(9):
            low = (found & self.mask) >> np.uint64(8 - i) << np.uint64(8 - i)
            high = low + np.uint64(1 << (8 - i))
            out[i] = (self.sums[np.searchsorted(self.keys, high)]
                      - self.sums[np.searchsorted(self.keys, low)])
        return out


@dataclass
class Mixer:
    """The mixer's weights and the correcting table."""
    weights: np.ndarray      # gates, predictors
    corrected: np.ndarray    # weighted ones and weighted total; gates, cells

    @classmethod
    def start(cls) -> Mixer:
        """A mixer that mostly trusts the longest context that has been seen often."""
        cells = 1 / (1 + np.exp(-(np.arange(CELLS) - CELLS // 2) / 2))
        table = np.stack([np.tile(cells, (GATES, 1)), np.ones((GATES, CELLS))]) * 4
        weights = np.tile([0.0, 0.1, 0.3, 0.4, 0.4], (GATES, 1))
        return cls(weights, table)

    def _inputs(self, found: np.ndarray, seen: list[np.ndarray], own: int) -> Iterator[tuple]:
        """For each bit of the byte: the bit, each predictor's logit of a 1, and the gate.

        ``own`` occurrences of the gram itself are left out of the counts.
        """
        for i in range(8):
            bit = ((found >> np.uint64(7 - i)) & np.uint64(1)).astype(np.int64)
            logits = np.empty((PREDICTORS, len(found)))
            gate = 0
            for k, along in enumerate(seen):
                same, other = np.maximum(along[i + 1] - own, 0), along[i] - along[i + 1]
                logits[k] = (2 * bit - 1) * (np.log(same + 0.3) - np.log(other + 0.3))
                if k >= PREDICTORS - 2:
                    gate = gate * 9 + _CLASSES[np.minimum(np.maximum(same, other), 127)]
            yield bit, logits, gate

    def _mixed(self, logits: np.ndarray, gate: np.ndarray) -> np.ndarray:
        mixed = sum(logits[k] * self.weights[gate, k] for k in range(PREDICTORS))
        return np.clip(mixed, -14, 14)

    def _cell(self, mixed: np.ndarray) -> np.ndarray:
        return np.clip(np.rint(mixed * 2).astype(np.int64) + CELLS // 2, 0, CELLS - 1)

    def learn(self, found: np.ndarray, counts: np.ndarray, seen: list[np.ndarray]) -> None:
        """One online Newton step for each bit position of some training grams.

        An occurrence is left out of the counts while its own bits are
        predicted, so that the weights suit texts that were not counted.
        ``seen`` has what each predictor's :class:`Follows` tells of the grams.
        """
        weight = counts.astype(np.float64)
        for bit, logits, gate in self._inputs(found, seen, 1):
            mixed = self._mixed(logits, gate)
            one = 1 / (1 + np.exp(-mixed))
            slope = np.empty((GATES, PREDICTORS))
            bend = np.empty((GATES, PREDICTORS, PREDICTORS))
            for k in range(PREDICTORS):
                slope[:, k] = np.bincount(gate, (bit - one) * weight * logits[k], GATES)
                for j in range(k + 1):
                    bend[:, k, j] = bend[:, j, k] = np.bincount(
                        gate, one * (1 - one) * weight * logits[k] * logits[j], GATES)
            mass = np.trace(bend, axis1=1, axis2=2)
            ridge = (0.02 * mass + 50)[:, None, None] * np.eye(PREDICTORS)
            self.weights += 0.1 * np.linalg.solve(bend + ridge, slope[..., None])[..., 0]
            cell = gate * CELLS + self._cell(mixed)
            self.corrected[0] += np.bincount(cell, weight * bit, GATES * CELLS).reshape(GATES, -1)
            self.corrected[1] += np.bincount(cell, weight, GATES * CELLS).reshape(GATES, -1)

    def log10(self, found: np.ndarray, seen: list[np.ndarray]) -> np.ndarray:
        """The logarithm of the probability of each gram's last byte."""
        out = np.zeros(len(found))
        corrected = self.corrected[0] / self.corrected[1]
        for bit, logits, gate in self._inputs(found, seen, 0):
            mixed = self._mixed(logits, gate)
            one = (1 / (1 + np.exp(-mixed)) + corrected[gate, self._cell(mixed)]) / 2
            out += np.log10(np.maximum(np.where(bit == 1, one, 1 - one), 1e-9))
        return out
