"""Zero-phase anti-aliasing filter for one block of frames.

This is an IIR filter, and a per-frame Python loop would be far too slow. Partial fraction expansion reduces
its state to one complex number per conjugate pole pair. Given the initial forward and backward states of a
short segment, its output is a matrix product, and only the frames retained by downsampling are computed.
"""

import math

import numpy as np

# Chebyshev type I low-pass parameters: order, passband ripple in dB, passband edge as a fraction of the
# output Nyquist frequency, and frames of odd-reflection padding at each end.
FILTER_ORDER = 8
RIPPLE_DB = 0.05
PASSBAND = 0.8
PAD_FRAMES = 27

_SEGMENT_LENGTH = 64


def _design_filter(factor: int) -> tuple[float, np.ndarray, np.ndarray]:
    """Return `(gain, poles, residues)`, where h[0] = `gain` and h[n] = `sum(residues * poles**n).real` for n > 0."""
    mu = np.arcsinh(1 / np.sqrt(10 ** (RIPPLE_DB / 10) - 1)) / FILTER_ORDER
    angles = np.pi * np.arange(1 - FILTER_ORDER, FILTER_ORDER, 2) / (2 * FILTER_ORDER)
    analog_poles = -np.sinh(mu + 1j * angles) * np.tan(np.pi * PASSBAND / (2 * factor))
    poles = (1 + analog_poles) / (1 - analog_poles)
    gain = 10 ** (-RIPPLE_DB / 20) * np.prod((1 - poles) / 2).real
    residues = (
        gain
        * (1 + 1 / poles) ** FILTER_ORDER
        / np.prod(1 - poles / poles[:, None] + np.eye(FILTER_ORDER), axis=1)
    )
    # Keep one pole per conjugate pair and double its residue to account for the other.
    return gain, poles[: FILTER_ORDER // 2], 2 * residues[: FILTER_ORDER // 2]


def _interleave_complex(values: np.ndarray) -> np.ndarray:
    """View a complex array as interleaved real and imaginary parts."""
    return np.ascontiguousarray(values).view(np.float64)


class Decimator:
    """Downsamples by `factor` after forward-backward filtering with steady-state initial conditions."""

    def __init__(self, factor: int):
        self.factor = factor
        gain, self._poles, residues = _design_filter(factor)
        steps = np.arange(_SEGMENT_LENGTH)
        pole_responses = residues * self._poles ** steps[:, None]
        impulse_response = np.concatenate([[gain], pole_responses[1:].sum(axis=1).real])
        # Build the matrices for the forward pass over a segment and for the backward pass over its output.
        input_to_output = np.triu(impulse_response[steps - steps[:, None]])
        state_to_output = _interleave_complex(pole_responses.conj()).T
        forward = np.vstack([input_to_output, state_to_output])
        self._to_forward_state = _interleave_complex(
            self._poles ** (_SEGMENT_LENGTH - steps[:, None])
        )
        self._to_last_output = forward[:, -1]
        self._to_backward_state = forward @ self._to_forward_state[::-1]
        self._to_output = np.vstack(
            [forward @ input_to_output.T, state_to_output[:, ::-1]]
        )

    def _entering_states(
        self, first_input: np.ndarray, contributions: np.ndarray
    ) -> np.ndarray:
        """Compute each segment's initial state with a recursive-doubling prefix scan over per-segment contributions."""
        steady_state = first_input[None, :, None] * self._poles / (1 - self._poles)
        states = np.concatenate(
            [steady_state, contributions.view(complex)[:-1]]
        ).reshape(len(contributions), -1)
        offset = 1
        decay = np.tile(self._poles**_SEGMENT_LENGTH, len(first_input))
        while offset < len(states) and np.abs(decay).max() > 1e-200:
            states[offset:] += decay * states[:-offset]
            offset, decay = 2 * offset, decay * decay
        return _interleave_complex(states).reshape(contributions.shape)

    def __call__(self, signal: np.ndarray) -> np.ndarray:
        """Decimate a channels-by-frames matrix, which must have more than `PAD_FRAMES` frames."""
        n_channels, n_frames = signal.shape
        frames = signal.T.astype(np.result_type(signal, np.int32))
        left_pad = 2 * frames[0] - frames[PAD_FRAMES:0:-1]
        right_pad = 2 * frames[-1] - frames[-2 : -PAD_FRAMES - 2 : -1]
        # Left-pad to a multiple of the segment length. Repeating the first input leaves the steady state unchanged.
        alignment_pad = np.repeat(
            left_pad[:1], -(n_frames + 2 * PAD_FRAMES) % _SEGMENT_LENGTH, axis=0
        )
        padded = np.concatenate([alignment_pad, left_pad, frames, right_pad]).reshape(
            -1, _SEGMENT_LENGTH, n_channels
        )

        # Layout per segment and channel: inputs, initial forward state, initial backward state.
        segments = np.empty(
            (len(padded), n_channels, _SEGMENT_LENGTH + 2 * FILTER_ORDER)
        )

        def apply_matrix(matrix: np.ndarray) -> np.ndarray:
            return (
                segments.reshape(-1, segments.shape[2])[:, : len(matrix)] @ matrix
            ).reshape(len(segments), n_channels, -1)

        segments[..., :_SEGMENT_LENGTH] = padded.swapaxes(1, 2)
        segments[..., _SEGMENT_LENGTH:-FILTER_ORDER] = self._entering_states(
            left_pad[0], apply_matrix(self._to_forward_state)
        )
        last_output = segments[-1, :, :-FILTER_ORDER] @ self._to_last_output
        segments[::-1, :, -FILTER_ORDER:] = self._entering_states(
            last_output, apply_matrix(self._to_backward_state)[::-1]
        )

        stride = math.gcd(self.factor, _SEGMENT_LENGTH)
        start, phase = divmod(len(alignment_pad) + PAD_FRAMES, stride)
        output = (
            apply_matrix(self._to_output[:, phase::stride].copy())
            .swapaxes(0, 1)
            .reshape(n_channels, -1)
        )
        return output[:, start :: self.factor // stride][
            :, : -(-n_frames // self.factor)
        ]
