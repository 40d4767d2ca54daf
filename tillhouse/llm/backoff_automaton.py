"""A smoothed n-gram model represented as a weighted automaton with failure arcs (Allauzen et al., 2003).

Each observed n-gram is an arc from its history state. N-grams shorter than the model order are also states.
A state's failure arc backs off to the state without its oldest word. Given counts c, the weights are the
logarithms of

    arc from the root    P(w) = (c(w) + 1/2) / (N + (V + 1) / 2)
    other arcs           P(w | h) = (c(h w) + a(h) P(w | h without its oldest word)) / (c(h) + a(h))
    failure arcs         a(h) / (c(h) + a(h))

This is Dirichlet smoothing, so each state's probabilities sum to one. The prior weight a(h) grows as a
power of c(h), like the number of distinct words that follow a history.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import GOLDEN_RATIO_64, combine_hashes, hash_words

ROOT_STATE = 0

_END_TOKEN = np.uint64(0)
_LANE_TOKENS = 256


@dataclass(frozen=True)
class Smoothing:
    """Parameters of the Dirichlet prior weight: a(h) = scale * c(h) ** power."""

    scale: float = 10.0
    power: float = 0.8


class Ngrams:
    """A batch of texts as a single token stream, with its distinct n-grams assigned ids starting at 1.

    The end token terminates each text and serves as the history for the next text's first word. The stream
    also starts with one. `ending_at[n][p]` is the id of the n-gram ending at position p, or 0 if it would cross
    a text boundary. `keys[g - 1]` is a 64-bit hash of n-gram g, and is odd only for unigrams.
    """

    def __init__(self, texts: pa.Array, order: int):
        words, offsets = hash_words(texts)
        stream = np.insert(words, offsets, _END_TOKEN)
        self.lengths = np.diff(offsets) + 1
        self.starts = offsets[:-1] + np.arange(1, len(offsets))
        history_lengths = np.append(
            0, np.arange(1, len(stream)) - np.repeat(self.starts - 1, self.lengths)
        )
        self.ending_at = [np.zeros(len(stream), np.int32)]
        keys = []
        hashes = stream
        for length in range(1, order + 1):
            has_history = history_lengths >= length - 1
            encoded = pc.dictionary_encode(
                pa.array(hashes[has_history] << np.uint64(1) | np.uint64(length == 1))
            )
            self.ending_at.append(np.zeros(len(stream), np.int32))
            self.ending_at[length][has_history] = (
                np.asarray(encoded.indices) + 1 + sum(map(len, keys))
            )
            keys.append(np.asarray(encoded.dictionary))
            hashes = combine_hashes(np.roll(hashes, 1), stream)
        self.keys = np.concatenate(keys)
        self.distinct = [len(ngram_keys) for ngram_keys in keys]
        self.tokens = self.ending_at[1]

    def counts(self, text_mask: np.ndarray) -> np.ndarray:
        """Count the occurrences of each n-gram in `keys` within the texts selected by `text_mask`."""
        token_mask = np.append(False, np.repeat(text_mask, self.lengths))
        return sum(
            np.bincount(ids[token_mask], minlength=len(self.keys) + 1)
            for ids in self.ending_at[1:]
        )[1:]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(values, self.starts)


class BackoffAutomaton:
    """The states and arcs of a corpus-wide model that are reachable from the texts in `ngrams`.

    `counts` holds the corpus count for each key in `ngrams.keys`. An out-of-vocabulary token has a self-loop
    on the root state.
    """

    def __init__(
        self,
        ngrams: Ngrams,
        counts: np.ndarray,
        tokens: int,
        vocabulary: int,
        smoothing: Smoothing,
    ):
        self._order = len(ngrams.distinct)
        self.counts = counts = np.append(tokens, counts)
        state_count = len(counts) - ngrams.distinct[-1]
        prior = smoothing.scale * np.maximum(counts[:state_count], 1) ** smoothing.power
        source, suffix, label = np.zeros((3, len(counts)), np.int32)
        probability = (counts + 0.5) / (tokens + 0.5 * (vocabulary + 1))
        first_id = 1
        for length, ngram_count in enumerate(ngrams.distinct, 1):
            ids = ngrams.ending_at[length]
            suffix_ids = ngrams.ending_at[length - 1]
            id_range = slice(first_id, first_id + ngram_count)
            source[ids], suffix[ids], label[ids] = (
                np.roll(suffix_ids, 1),
                suffix_ids,
                ngrams.tokens,
            )
            if length > 1:
                weight = prior[source[id_range]]
                backoff_prob = probability[suffix[id_range]]
                probability[id_range] = (counts[id_range] + weight * backoff_prob) / (
                    counts[source[id_range]] + weight
                )
            first_id += ngram_count

        all_ids = np.arange(len(counts), dtype=np.int32)
        target = np.where((all_ids < state_count) & (counts > 0), all_ids, suffix)
        end_token_id = ngrams.tokens[0]
        target[label == end_token_id] = target[end_token_id]
        arcs = np.flatnonzero((counts > 0) | (source == ROOT_STATE))
        arcs = arcs[arcs != ROOT_STATE]
        self._arcs = pd.Index(_arc_key(source[arcs], label[arcs]))
        self._arc_targets = target[arcs]
        self._arc_weights = np.log10(probability[arcs])
        self._failure_targets = suffix
        self._failure_weights = np.log10(prior / (counts[:state_count] + prior))
        self.root_weights = np.log10(probability[: ngrams.distinct[0] + 1])

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token given the preceding tokens.

        The stream is split into lanes that advance in lockstep. A state depends only on the last order - 1 tokens,
        so each lane starts that many tokens early to reach the correct state before its first token.
        """
        lane_starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(lane_starts), ROOT_STATE)
        log_probs = np.zeros((len(lane_starts), _LANE_TOKENS))
        for step in range(1 - self._order, _LANE_TOKENS):
            weights = self._advance(
                states, tokens.take(lane_starts + step, mode="clip")
            )
            if step >= 0:
                log_probs[:, step] = weights
        return log_probs.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Advance `states` in place by one token, backing off until an arc matches. Return each lane's total weight."""
        weights = np.zeros(len(states))
        pending = np.arange(len(states))
        while len(pending):
            arcs = self._arcs.get_indexer(_arc_key(states[pending], labels[pending]))
            has_arc = arcs >= 0
            weights[pending[has_arc]] += self._arc_weights[arcs[has_arc]]
            states[pending[has_arc]] = self._arc_targets[arcs[has_arc]]
            pending = pending[~has_arc]
            weights[pending] += self._failure_weights[states[pending]]
            states[pending] = self._failure_targets[states[pending]]
        return weights


def _arc_key(states: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Pack each (state, label) into a 64-bit key. The odd multiplier improves hashing and keeps keys unique."""
    return (states.astype(np.int64) << 32 | labels).view(np.uint64) * GOLDEN_RATIO_64
