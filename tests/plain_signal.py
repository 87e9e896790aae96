"""Unoptimized reference signal pipeline that filters whole files sample by sample using second-order sections."""

import cmath
import math

import numpy as np


def _second_order_sections(factor: int) -> list[tuple[float, float, float]]:
    """Return the gain and denominator coefficients of each section. The numerator is always (1, 2, 1)."""
    mu = math.asinh(1 / math.sqrt(10**0.005 - 1)) / 8
    sections = []
    for k in range(4):
        angle = math.pi * (2 * k + 1) / 16
        analog_pole = complex(
            -math.sinh(mu) * math.sin(angle), math.cosh(mu) * math.cos(angle)
        )
        analog_pole *= math.tan(0.4 * math.pi / factor)
        radius, phase = cmath.polar((1 + analog_pole) / (1 - analog_pole))
        a1, a2 = -2 * radius * math.cos(phase), radius**2
        sections.append(((1 + a1 + a2) / 4, a1, a2))
    return sections


def _apply_filter_pass(values: list[float], factor: int) -> list[float]:
    for gain, a1, a2 in _second_order_sections(factor):
        x1 = x2 = y1 = y2 = values[0]
        filtered = []
        for x in values:
            y = gain * (x + 2 * x1 + x2) - a1 * y1 - a2 * y2
            x1, x2, y1, y2 = x, x1, y, y1
            filtered.append(y)
        values = filtered
    return [value * 10**-0.0025 for value in values]


def decimate(frames: np.ndarray, factor: int) -> np.ndarray:
    channels = []
    for channel in frames.T.astype(float):
        padded = np.pad(channel, 27, "reflect", reflect_type="odd").tolist()
        channels.append(
            _apply_filter_pass(_apply_filter_pass(padded, factor)[::-1], factor)[::-1][
                27:-27:factor
            ]
        )
    return np.array(channels).T


def normalize(frames: np.ndarray) -> np.ndarray:
    return np.array([frame / (math.hypot(*frame) or 1) for frame in frames])


def downsample_recording(recording: dict) -> np.ndarray:
    """Return frames downsampled to 256 Hz, given a sample row joined with its signal file."""
    frames = np.frombuffer(recording["content"], "<u2").reshape(
        -1, recording["num_channels"]
    )
    return decimate(frames, recording["sample_freq"] // 256)
