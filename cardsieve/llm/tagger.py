"""A character-level bidirectional LSTM with a linear-chain CRF on top, in NumPy.

Inference may run over an entire corpus, so the model is small and its activations are piecewise linear: gates
are clipped to [0, 1] and cell values to [-1, 1]. Arrays have shape (step, feature, sequence), so that one
time step for a batch of sequences is a single matrix multiplication.

Tags use BIO encoding: 0 is outside any span, `2k + 1` begins a span of entity type `k` and `2k + 2` continues it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import batched

import numpy as np

from cardsieve.llm import crf

Span = tuple[int, int, int]

# ASCII characters map to themselves, except that digits map to "0". All non-ASCII characters share one symbol.
_NON_ASCII_SYMBOL = 128
_SYMBOL_TABLE = np.array(
    [
        ord("0") if chr(code).isdigit() else code
        for code in range(_NON_ASCII_SYMBOL + 1)
    ],
    np.uint8,
)
_WINDOWS_PER_BATCH = 1024
_ANY_CHARACTER = re.compile(".", re.DOTALL)


def text_to_symbols(text: str) -> np.ndarray:
    """Map each code point to its input symbol id."""
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), mode="clip"
    )


def spans_to_tags(spans: Sequence[Span], length: int) -> np.ndarray:
    """Encode `(entity_type, start, end)` spans as BIO tags for a text of `length` characters."""
    tags = np.zeros(length, np.uint8)
    for entity_type, start, end in spans:
        tags[start:end] = 2 * entity_type + 2
        tags[start] = 2 * entity_type + 1
    return tags


def tags_to_spans(tags: np.ndarray) -> list[Span]:
    """Decode BIO tags into spans. An inside tag with no open span of its type starts a new span."""
    types = (tags.astype(int) - 1) // 2
    bounds = np.flatnonzero(
        (np.diff(types, prepend=-1, append=-1) != 0) | np.append(tags % 2 == 1, False)
    ).tolist()
    return [
        (int(types[start]), start, end)
        for start, end in zip(bounds, bounds[1:])
        if types[start] >= 0
    ]


@dataclass(frozen=True)
class Tagger:
    """BiLSTM-CRF parameters. The first axis of `gates` and `output` is the LSTM direction.

    `gates` maps a step's hidden state, symbol embedding and a constant bias input to the input, forget and output
    gates and the cell candidate. `transitions[a, b]` is the score of tag `b` following tag `a`.
    """

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        num_types: int,
        hidden_size: int,
        embedding_dim: int,
        rng: np.random.Generator,
    ) -> Tagger:
        """Create a randomly initialized tagger that is biased to predict the outside tag everywhere."""
        num_tags = 2 * num_types + 1
        gates = rng.normal(
            0, 0.08, (2, 4 * hidden_size, hidden_size + embedding_dim + 1)
        )
        gates[:, :, -1] = np.repeat([0.5, 0.7, 0.7, 0.0], hidden_size)
        params = (
            rng.normal(0, 0.7, (embedding_dim, _NON_ASCII_SYMBOL + 1)),
            gates,
            rng.normal(0, 0.1, (2, num_tags, hidden_size)),
            3.0 * (np.arange(num_tags) == 0)[:, None],
            np.zeros((num_tags, num_tags)),
        )
        return cls(*(param.astype(np.float32) for param in params))

    def find_spans(
        self,
        texts: Sequence[str],
        window: int = 384,
        margin: int = 32,
        cue: re.Pattern = _ANY_CHARACTER,
    ) -> list[list[Span]]:
        """Find the spans in texts of any length. Spans in which no `cue` match starts may be omitted.

        Texts are decoded in sliding windows that overlap by twice `margin`. Each character takes its tag from the
        window that gives it the most context, and spans are extracted from the tags of the whole text. Windows are
        independent, so those triggered by `cue` are decoded first, and a text's remaining windows only if a span
        may extend into one of them.
        """
        stride = window - 2 * margin
        tags: dict[int, np.ndarray] = {}

        def decode_windows(positions: set[tuple[int, int]]) -> None:
            for batch in batched(sorted(positions), _WINDOWS_PER_BATCH):
                batch_text = "".join(
                    _slice_with_padding(texts[row], start - margin, window)
                    for row, start in batch
                )
                decoded = crf.decode_best_paths(
                    self.emissions(text_to_symbols(batch_text).reshape(-1, window).T),
                    self.transitions,
                )
                center_tags = decoded[margin : margin + stride].T
                for index in np.flatnonzero(center_tags.any(axis=1)):
                    row, start = batch[index]
                    if row not in tags:
                        tags[row] = np.zeros(len(texts[row]) + stride, np.uint8)
                    tags[row][start : start + stride] = center_tags[index]

        def needs_full_decode(row: int) -> bool:
            bounds = range(stride, len(texts[row]), stride)
            open_bounds = (
                pos
                for pos in bounds
                if ((row, pos - stride) in triggered) != ((row, pos) in triggered)
            )
            return any(tags[row][pos - 1] or tags[row][pos] for pos in open_bounds)

        triggered = {
            (row, start)
            for row, text in enumerate(texts)
            for start in _find_triggered_window_starts(text, cue, stride)
        }
        decode_windows(triggered)
        decode_windows(
            {
                (row, start)
                for row in filter(needs_full_decode, tags)
                for start in range(0, len(texts[row]), stride)
            }
            - triggered
        )
        return [
            tags_to_spans(tags[row][: len(text)]) if row in tags else []
            for row, text in enumerate(texts)
        ]

    def emissions(self, symbols: np.ndarray) -> np.ndarray:
        """Compute the emission score of each tag at each step of each sequence."""
        scores = np.empty(
            (len(symbols), len(self.transitions), symbols.shape[1]), self.gates.dtype
        )
        scores[:] = self.output_bias
        for step, (*_, hidden) in enumerate(self._steps(symbols)):
            forward_scores, backward_scores = self.output @ hidden
            scores[step] += forward_scores
            scores[-1 - step] += backward_scores
        return scores

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, Tagger]:
        """Compute the CRF loss for a batch of tagged sequences and its gradient with respect to every parameter."""
        history = [
            [activation.copy() for activation in step] for step in self._steps(symbols)
        ]
        inputs, gates, cells, hiddens = map(np.array, zip(*history))
        outputs = self.output @ hiddens
        scores = outputs[:, 0] + outputs[::-1, 1] + self.output_bias
        loss, d_scores, d_transitions = crf.compute_loss_and_gradients(
            scores, self.transitions, tags
        )

        hidden_size = hiddens.shape[2]
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
        clip_min = np.repeat([0, 0, 0, -1], hidden_size)[:, None].astype(gates.dtype)
        local_grads = np.concatenate(
            [candidate, np.concatenate([0 * cells[:1], cells[:-1]]), cells, input_gate],
            axis=2,
        )
        local_grads *= (gates > clip_min) & (gates < 1)
        unclipped = np.abs(cells) < 1

        d_outputs = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_hiddens = self.output.mT @ d_outputs
        d_gates = np.empty_like(gates)
        d_inputs = np.empty_like(inputs)
        d_hidden_next = d_cell_next = 0
        for step in reversed(range(len(symbols))):
            d_hidden = d_hiddens[step] + d_hidden_next
            d_cell = (d_hidden * output_gate[step] + d_cell_next) * unclipped[step]
            d_gates[step] = (
                np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
                * local_grads[step]
            )
            d_inputs[step] = self.gates.mT @ d_gates[step]
            d_hidden_next = d_inputs[step, :, :hidden_size]
            d_cell_next = d_cell * forget_gate[step]

        flat_symbols = _stack_bidirectional(symbols).ravel()
        d_embedding = [
            np.bincount(flat_symbols, row.ravel(), _NON_ASCII_SYMBOL + 1)
            for row in np.moveaxis(d_inputs, 2, 0)[hidden_size:-1]
        ]
        return loss, Tagger(
            np.array(d_embedding),
            (d_gates @ inputs.mT).sum(axis=0),
            (d_outputs @ hiddens.mT).sum(axis=0),
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        )

    def _steps(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's inputs, gates, cell and hidden state for both directions. The next step overwrites them."""
        hidden_size = self.output.shape[2]
        batch_size = symbols.shape[1]
        inputs = np.ones((2, self.gates.shape[2], batch_size), self.gates.dtype)
        gates = np.empty((2, 4 * hidden_size, batch_size), self.gates.dtype)
        cell, hidden = np.zeros((2, 2, hidden_size, batch_size), self.gates.dtype)
        input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=1)
        control_gates = gates[:, : 3 * hidden_size]
        for step_symbols in _stack_bidirectional(symbols):
            inputs[:, :hidden_size] = hidden
            for direction in range(2):
                self.embedding.take(
                    step_symbols[direction],
                    axis=1,
                    out=inputs[direction, hidden_size:-1],
                    mode="clip",
                )
            np.matmul(self.gates, inputs, out=gates)
            control_gates.clip(0, 1, out=control_gates)
            candidate.clip(-1, 1, out=candidate)
            cell *= forget_gate
            cell += np.multiply(input_gate, candidate, out=hidden)
            cell.clip(-1, 1, out=cell)
            np.multiply(output_gate, cell, out=hidden)
            yield inputs, gates, cell, hidden


def train(
    tagger: Tagger,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.02,
) -> None:
    """Train `tagger` in place with Adam on up to `steps` batches of `(symbols, tags)`."""
    params = list(vars(tagger).values())
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step, (symbols, tags) in zip(range(1, steps + 1), batches):
        grads = astuple(tagger.gradients(symbols, tags)[1])
        # RNN gradients can explode, so average them over the batch and clip the global norm to 1.
        clip_divisor = max(
            np.sqrt(sum((grad**2).sum() for grad in grads)), symbols.shape[1]
        )
        step_size = (
            learning_rate
            * min(1, 2.02 - 2 * step / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad / clip_divisor - first_moment)
            second_moment += 0.01 * ((grad / clip_divisor) ** 2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)


def _find_triggered_window_starts(
    text: str, cue: re.Pattern, stride: int
) -> Iterator[int]:
    """Yield the start offset of each `stride`-character segment in which a `cue` match starts."""
    start = 0
    while start < len(text) and (match := cue.search(text, start)):
        start = match.start() - match.start() % stride
        yield start
        start += stride


def _slice_with_padding(text: str, start: int, length: int) -> str:
    """Return `length` characters from offset `start`, padding out-of-range positions with spaces."""
    return (" " * -start + text[max(start, 0) : start + length]).ljust(length)


def _stack_bidirectional(symbols: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.stack([symbols, symbols[::-1]], axis=1))
