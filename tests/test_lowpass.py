import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from signalframe.functions.lowpass import Decimator
from tests import plain_signal


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(
    arrays(np.uint16, st.tuples(st.integers(28, 400), st.integers(1, 3))),
    st.sampled_from([1, 2, 3, 4, 8, 40]),
)
def test_decimator_matches_reference_implementation(frames, factor):
    np.testing.assert_allclose(
        Decimator(factor)(frames.T).T,
        plain_signal.decimate(frames, factor),
        rtol=0,
        atol=1e-6,
    )


@pytest.mark.parametrize("factor", [1, 2, 4, 8])
@pytest.mark.parametrize("share_of_cutoff", [0, 0.3, 0.9, 1.0, 1.1, 1.2])
def test_decimator_has_zero_phase_chebyshev_response(factor, share_of_cutoff):
    cutoff = 0.8 * np.pi / factor
    wave = np.cos(share_of_cutoff * cutoff * np.arange(12000) + 0.3)
    warped_freq = np.tan(share_of_cutoff * cutoff / 2) / np.tan(cutoff / 2)
    gain = 1 / (
        1 + (10**0.005 - 1) * np.polynomial.Chebyshev.basis(8)(warped_freq) ** 2
    )
    steady_state = slice(4000 // factor, 8000 // factor)
    np.testing.assert_allclose(
        Decimator(factor)(wave[None])[0, steady_state],
        gain * wave[::factor][steady_state],
        atol=1e-9,
    )


def test_constant_channels_have_no_edge_transients():
    filtered = Decimator(4)(np.array([[0] * 101, [1000] * 101], np.uint16))
    assert filtered.shape == (2, 26) and not filtered[0].any()
    np.testing.assert_allclose(filtered[1], 1000 * 10**-0.005)
