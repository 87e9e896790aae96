from datetime import datetime

import numpy as np
import pytest
from pyspark.sql.functions import lit

from signalframe.functions.parsing import (
    data_path_from_header,
    dataset_from_path,
    parse_decimal,
    parse_electrodes,
    parse_integer,
    parse_timestamp,
    patient_id_from_path,
    signal_type,
)
from signalframe.functions.payloads import (
    decode_payload,
    encode_payload,
    payload_byte_tokens,
    payload_status,
    value_statistics,
)
from signalframe.functions.times import chunk_bounds, micros_between
from signalframe.session import create_local_df
from tests.support import timestamp_at, packed, rows


def apply(spark, function, values, dtype="string") -> list:
    df = create_local_df(
        spark, [{"value": value} for value in values], f"value {dtype}"
    ).coalesce(1)
    return df.select(function("value")).toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    "function, cases",
    [
        (
            patient_id_from_path,
            {
                "inv/pat_123/x": 123,
                "a/pat_007": 7,
                "inv/pat_12b/x": None,
                "pat_1/x": None,
            },
        ),
        (
            dataset_from_path,
            {
                "inv/pat_1": "inv",
                "old_inv/a": "inv",
                "surf30/a": "surf",
                "surf/a": None,
                "INV": None,
            },
        ),
        (data_path_from_header, {"a.head/b.head": "a.head/b.data"}),
        (
            parse_electrodes,
            {
                "[GA1,ECG]": ["GA1", "ECG"],
                "['A', 'B']": ["A", "B"],
                "": [""],
                "A,,A": ["A", "", "A"],
            },
        ),
        (
            parse_integer,
            {
                "+07": 7,
                "-2147483648": -(2**31),
                "2147483648": None,
                "1.0": None,
                " 1": None,
                "1\n": None,
            },
        ),
        (
            parse_decimal,
            {
                "0.179": 0.179,
                "-.5e1": -5.0,
                "1,5": None,
                "NaN": None,
                "1e999": None,
                "1d": None,
            },
        ),
        (
            parse_timestamp,
            {
                "2021-03-28 02:30:00": datetime(2021, 3, 28, 2, 30),
                "2020-02-29 23:59:59.25": datetime(2020, 2, 29, 23, 59, 59, 250000),
                "2021-02-29 00:00:00": None,
                "2021-01-01T00:00:00": None,
                "2008": None,
                None: None,
            },
        ),
    ],
)
def test_string_parsing(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


@pytest.mark.parametrize(
    "dataset, expected",
    [
        ("inv", [1, 2, 3, 3, 0, 0, 0]),
        ("surf", [1, 2, 3, 3, 3, 3, 3]),
        ("Surf", [None] * 7),
    ],
)
def test_signal_type_uses_exact_name_match(spark, dataset, expected):
    names = ["ECG", "EKG", "FP", "PHO", "FP1", "ecg", "GA1"]
    assert apply(spark, lambda name: signal_type(name, lit(dataset)), names) == expected


def test_time_arithmetic_ignores_daylight_saving(spark):
    df = create_local_df(
        spark, [{"start": timestamp_at(0.5), "i": 1000}], "start timestamp_ntz, i int"
    )
    bounds_df = df.select("start", *chunk_bounds("start", "i", window_sec=5))
    elapsed_df = bounds_df.withColumn("us", micros_between("start", "chunk_end_ts"))
    assert rows(elapsed_df) == [
        (timestamp_at(0.5), timestamp_at(5000.5), timestamp_at(5005.5), 5005_000_000)
    ]


def test_payloads_round_trip_bit_for_bit(spark):
    payloads = [
        packed([1.5, -0.0, np.nan, np.inf, 5e-324]),
        b"",
        None,
        np.random.default_rng(0).bytes(4096),
    ]
    assert (
        apply(
            spark, lambda data: encode_payload(decode_payload(data)), payloads, "binary"
        )
        == payloads
    )


def test_invalid_payloads_do_not_misalign_adjacent_rows(spark):
    payloads = [b"abc", packed([1, 2]), None, bytes(9), packed([3])]
    assert apply(spark, decode_payload, payloads, "binary") == [
        None,
        [1, 2],
        None,
        None,
        [3],
    ]
    assert apply(spark, payload_status, payloads, "binary") == [
        "ragged",
        "ok",
        "missing",
        "ragged",
        "ok",
    ]


def test_tokens_are_unsigned_bytes(spark):
    assert apply(spark, payload_byte_tokens, [b"\0\x80\xff", b"", None], "binary") == [
        [0, 128, 255],
        [],
        None,
    ]


def test_statistics_skip_non_finite_values(spark):
    mixed, empty, malformed = apply(
        spark, value_statistics, [packed([np.nan, 2, np.inf, -3]), b"", b"x"], "binary"
    )
    assert list(mixed.values()) == [4, 2, 2, -3, -3, 2, -1, 13, -8, 5]
    assert list(empty.values()) == [0, 0] + [None] * 8
    assert malformed is None


@pytest.mark.parametrize("payload", [None, b"", packed([np.nan])])
def test_statistics_handle_batch_without_finite_values(spark, payload):
    assert apply(
        spark, lambda data: value_statistics(data).min_value, [payload], "binary"
    ) == [None]
