"""Viterbi decoding for sequence labelling with a constant penalty for switching labels."""

import numpy as np

WINDOW_SIZE = 1024


def decode_best_spans(
    cumulative_scores: np.ndarray, penalty: float
) -> list[tuple[int, int, int]]:
    """Return the Viterbi path as (start, exclusive end, label) spans, given each label's cumulative scores.

    The best path ending in a label scores that label's cumulative score plus a gain from using other labels earlier.
    Gains are a running maximum, so the recurrence is iterated over one window of positions at a time until it
    converges. This takes one pass, plus one more per label switch.
    """
    length = cumulative_scores.shape[1]
    gains = np.zeros_like(cumulative_scores)
    for start in range(0, length - 1, WINDOW_SIZE):
        window = slice(start, min(start + WINDOW_SIZE, length - 1))
        next_gains = gains[:, window.start + 1 : window.stop + 1]
        while True:
            switch_gains = (
                (cumulative_scores[:, window] + gains[:, window]).max(axis=0)
                - penalty
                - cumulative_scores[:, window]
            )
            updated_gains = np.maximum(
                np.maximum.accumulate(switch_gains, axis=1), gains[:, start, None]
            )
            if np.array_equal(updated_gains, next_gains):
                break
            next_gains[:] = updated_gains
    spans, end = [], length
    while end:
        label = int((cumulative_scores[:, end - 1] + gains[:, end - 1]).argmax())
        start = int(gains[label].searchsorted(gains[label, end - 1]))
        spans.append((start, end, label))
        end = start
    return spans[::-1]
