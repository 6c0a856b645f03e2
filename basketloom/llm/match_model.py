"""An adaptive match model that predicts bits from what followed the context's previous occurrence in the same text.

Confidence grows with the match length, the number of consecutive correctly predicted bytes. A repeat of any long
passage therefore costs almost no bits, however unlikely the passage is in the corpus.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from basketloom.llm.count_pages import ODDS_UNIT
from basketloom.llm.ragged import run_starts

# Match lengths are capped at LONGEST_RUN. At match length n, a prediction has log odds FIRST_LOG_ODDS + n / 2.
LONGEST_RUN, FIRST_LOG_ODDS = 12, 1.0
# Whole texts are grouped into chunks of about this many bytes, so that the arrays fit in the CPU cache.
STEP_BYTES = 2**15
# Multiplier for Fibonacci hashing of a context to 32 bits: the fractional part of the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def _build_outcome_odds() -> np.ndarray:
    confidence, xor_diff, bit = np.ogrid[: LONGEST_RUN + 2, :256, :8]
    log_odds = (confidence > 0) * (FIRST_LOG_ODDS + (confidence - 1) / 2) / ODDS_UNIT
    leading_bits = xor_diff >> 7 - bit
    return (
        (log_odds * (leading_bits == 0) - log_odds * (leading_bits == 1))
        .astype(np.int8)
        .view(np.uint64)
        .ravel()
    )


# Log odds of the eight observed bits for each outcome, packed as signed bytes. They are zero after a mispredicted bit.
OUTCOME_ODDS = _build_outcome_odds()


def predict_outcomes(
    data: np.ndarray, windows: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    """Return `256 * confidence + (predicted ^ actual)` for the byte after each 8-byte context window.

    `text_starts` holds the index of each text's first window. Confidence is 0 if the window's hash has not occurred
    earlier in the same text, and the match length plus one otherwise.
    """
    next_bytes = data[windows.itemsize :]
    outcomes = np.zeros(len(next_bytes), np.uint16)
    for start, stop in pairwise(
        [*run_starts(text_starts // STEP_BYTES), len(text_starts)]
    ):
        chunk = slice(
            text_starts[start],
            text_starts[stop] if stop < len(text_starts) else len(next_bytes),
        )
        outcomes[chunk] = _compute_outcomes(
            next_bytes[chunk], windows[chunk], text_starts[start:stop] - chunk.start
        )
    return outcomes


def _compute_outcomes(
    next_bytes: np.ndarray, windows: np.ndarray, text_starts: np.ndarray
) -> np.ndarray:
    positions = np.arange(len(next_bytes), dtype=np.int32)
    pairs = (windows * np.uint64(GOLDEN_RATIO_64)).view("<i4").reshape(-1, 2)
    pairs[:, 0] = positions
    pairs.view("<u8").sort(axis=0)
    order, hashes = pairs.T
    prev_occurrence = np.full(len(positions), -1, np.int32)
    duplicate_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    prev_occurrence[order[duplicate_indices + 1]] = order[duplicate_indices]

    has_prediction = prev_occurrence >= text_starts.astype(np.int32).repeat(
        np.diff(text_starts, append=len(positions))
    )
    xor_diff = next_bytes ^ next_bytes.take(prev_occurrence, mode="wrap")
    last_miss = np.maximum.accumulate(positions * (~has_prediction | (xor_diff > 0)))
    confidence = (
        np.minimum(positions - np.roll(last_miss, 1), LONGEST_RUN + 1) * has_prediction
    )
    return confidence << 8 | xor_diff
