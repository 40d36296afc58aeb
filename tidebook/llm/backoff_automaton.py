"""An n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

States are contexts seen in training, and arcs are n-grams seen in training. If a state has no arc for the next
token, its failure arc backs off to the context that is one word shorter and applies the state's backoff weight.
The root has an arc for every token.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

# Beginning- and end-of-sequence token IDs.
BEGIN, END = 0, 1

_ROOT = 0
_TOKENS_PER_LANE = 64


@dataclass(frozen=True)
class Smoothing:
    """Dirichlet smoothing (MacKay and Peto, 1995): p(w | h) = (c(hw) + m * p(w | shorter h)) / (c(h) + m).

    The prior mass m is `strength * c(h) ** growth`. It approximates the number of distinct continuations used in
    Witten-Bell smoothing, which grows with the count according to Heaps' law. Unigrams use add-one smoothing.
    """

    strength: float = 16.0
    growth: float = 0.7

    def mass(self, context_counts: np.ndarray) -> np.ndarray:
        """Return the prior mass for each context count."""
        return self.strength * np.maximum(context_counts, 1) ** self.growth


@dataclass(frozen=True)
class NGrams:
    """N-grams of one order: the last `token` of each, and its `context` and `suffix` as indices into the (n-1)-grams."""

    token: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


class BackoffAutomaton:
    """Automaton for a subset of a model's n-grams, given by order from unigrams up with their corpus-wide counts.

    `unigram_denominator` is the add-one smoothing denominator: training token count + vocabulary size + 1.
    """

    def __init__(
        self,
        levels: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        unigram_denominator: int,
        smoothing: Smoothing,
    ) -> None:
        self._alphabet = len(counts[0])
        failure = [np.array([_ROOT])]
        failure_weight = [np.zeros(1)]
        labels, weights, targets = [], [], []
        # Probability, target state and prior mass of each n-gram of the previous order.
        probability = None
        state = np.array([_ROOT])
        mass = None
        for order, (ngrams, count) in enumerate(zip(levels, counts, strict=True), 1):
            if order == 1:
                probability = np.where(
                    ngrams.token == BEGIN, 1.0, (count + 1) / unigram_denominator
                )
            else:
                prior = mass[ngrams.context]
                probability = (count + prior * probability[ngrams.suffix]) / (
                    counts[order - 2][ngrams.context] + prior
                )
            source = state[ngrams.context]
            state = state[ngrams.suffix]
            if order < len(levels):
                mass = smoothing.mass(count)
                contexts = np.flatnonzero((count > 0) & (ngrams.token != END))
                first_state = sum(map(len, failure))
                failure.append(state[contexts])
                failure_weight.append(
                    np.log10(mass[contexts] / (count[contexts] + mass[contexts]))
                )
                state[contexts] = first_state + np.arange(len(contexts))
            arcs = np.flatnonzero((count > 0) | (order == 1))
            labels.append(source[arcs] * self._alphabet + ngrams.token[arcs])
            weights.append(np.log10(probability[arcs]))
            targets.append(state[arcs])
        self._arcs = pd.Index(np.concatenate(labels))
        self._weight = np.concatenate(weights)
        self._target = np.concatenate(targets)
        self._failure = np.concatenate(failure)
        self._failure_weight = np.concatenate(failure_weight)

    def traverse(self, tokens: np.ndarray, order: int) -> np.ndarray:
        """Run the automaton over `tokens` from left to right and return the log10 probability of each token.

        Tokens are split into lanes that are processed in lockstep. A state depends only on the last `order - 1`
        tokens, so starting each lane at the root that many tokens early reproduces the previous lane's final state.
        """
        log_probs = np.zeros(len(tokens))
        starts = np.arange(0, len(tokens), _TOKENS_PER_LANE)
        states = np.full(len(starts), _ROOT)
        for offset in range(1 - order, _TOKENS_PER_LANE):
            lanes = slice(*starts.searchsorted([-offset, len(tokens) - offset]))
            positions = starts[lanes] + offset
            states[lanes], step_log_probs = self._step(states[lanes], tokens[positions])
            if offset >= 0:
                log_probs[positions] = step_log_probs
        return log_probs

    def _step(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        states, backoff_weights = states.copy(), np.zeros(len(states))
        arcs = self._arcs.get_indexer(states * self._alphabet + tokens)
        while len(unmatched := np.flatnonzero(arcs < 0)):
            backoff_weights[unmatched] += self._failure_weight[states[unmatched]]
            states[unmatched] = self._failure[states[unmatched]]
            arcs[unmatched] = self._arcs.get_indexer(
                states[unmatched] * self._alphabet + tokens[unmatched]
            )
        return self._target[arcs], backoff_weights + self._weight[arcs]
