import random

import pytest

from signalframe.operators.labels import count_window_states, label_chunks, match_ictal
from tests.support import timestamp_at, rows, sample, make_seizure, table

# Each case is (seizure intervals, window start, expected state), assuming a one-hour horizon.
ONE_SECOND_CASES = [
    ([], 0, 0),
    ([(3601, 3700)], 0, 2),
    ([(3602, 3700)], 0, 0),
    ([(10, 20)], 9, 1),
    ([(10, 20)], 20, 1),
    ([(10, 20)], 21, 0),
    ([(100, 110), (0, 10)], 5, 1),
    ([(0, 10), (100, 110)], 5, 1),
    ([(10, 9.5)], 9.25, 1),
    ([(10, 5)], 7, 2),
]
FIVE_SECOND_CASES = [
    ([(10, 20)], 0, 2),
    ([(0, 10), (20, 30)], 15, 1),
    ([(0, 10), (20, 30)], 25, 1),
    ([(3605, 3606)], 0, 2),
]


@pytest.mark.parametrize(
    "window_sec, cases", [(1, ONE_SECOND_CASES), (5, FIVE_SECOND_CASES)]
)
def test_states_at_interval_boundaries(spark, window_sec, cases):
    intervals = [
        (patient, *interval)
        for patient, case in enumerate(cases)
        for interval in case[0]
    ]
    seizures_df = table(
        spark,
        "seizures",
        [make_seizure(row_id, *interval) for row_id, interval in enumerate(intervals)],
    )
    chunks = [
        {"id": i, "patient_id": i, "chunk_start_ts": timestamp_at(start)}
        for i, (_, start, _) in enumerate(cases)
    ]
    labeled_df = label_chunks(
        table(spark, "data_chunks", chunks), seizures_df, window_sec=window_sec
    )
    assert rows(labeled_df, "id", "state") == [
        (i, state) for i, (_, _, state) in enumerate(cases)
    ]


def test_boundary_aligned_seizure_labels_one_extra_window_at_each_end(spark):
    spans = [(0, 3600), (3600, 3599), (7499, 3600)]
    samples = [
        sample(i, 1, start, duration_in_sec=seconds)
        for i, (start, seconds) in enumerate(spans)
    ]
    seizures = [make_seizure(1, 1, 9300, 9600), make_seizure(2, 1, 14100, 14400)]
    counts_df = count_window_states(
        table(spark, "samples", samples), table(spark, "seizures", seizures)
    )
    assert rows(counts_df) == [
        (0, 1, 3600, 0, 0),
        (1, 1, 2099, 0, 1500),
        (2, 1, 898, 302, 2400),
    ]


def test_nested_and_duplicate_seizures_match_brute_force_join(spark, as_if_large):
    rng = random.Random(1)
    onsets = [rng.randrange(0, 20000, 500) for _ in range(60)]
    intervals = [(onset, onset + rng.choice([0, 400, 5000])) for onset in onsets]
    starts = range(-100, 26000, 50)
    chunks_df = table(
        spark,
        "data_chunks",
        [{"id": s, "patient_id": 1, "chunk_start_ts": timestamp_at(s)} for s in starts],
    )
    seizures_df = table(
        spark,
        "seizures",
        [make_seizure(i, 1, *interval) for i, interval in enumerate(intervals)],
    )
    overlaps = {
        s: [
            (on, i) for i, (on, off) in enumerate(intervals) if on <= s + 1 and off >= s
        ]
        for s in starts
    }
    assert rows(match_ictal(chunks_df, seizures_df)) == [
        (s, 1, len(matches), min(matches)[1])
        for s, matches in overlaps.items()
        if matches
    ]


def test_very_long_seizure_does_not_label_other_patients(spark):
    seizures = [
        make_seizure(1, 1, 0, 10**11),
        {**make_seizure(2, 2, 0, 0), "offset_ts": None},
    ]
    chunks = [
        {"id": patient, "patient_id": patient, "chunk_start_ts": timestamp_at(10**8)}
        for patient in (1, 2)
    ]
    labeled_df = label_chunks(
        table(spark, "data_chunks", chunks), table(spark, "seizures", seizures)
    )
    assert rows(labeled_df, "id", "state") == [(1, 1), (2, 0)]
