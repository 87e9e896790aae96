"""Generate a small snapshot of edge-case test data. All corrupt files and rows are synthetic."""

import random
from datetime import datetime

import numpy as np

from tests.support import (
    timestamp_at,
    make_file_row,
    make_header,
    packed,
    raw,
    sample,
    make_seizure,
)

# Maps patient ID to dataset ID. Dataset 6 does not exist, and patient 902 is missing from the catalog.
_PATIENT_DATASET_IDS = {
    102: 1,
    103: 1,
    202: 2,
    303: 3,
    402: 4,
    502: None,
    602: 6,
    702: 8,
    802: 2,
}
_ELECTRODE_NAMES = [
    "GA1,ECG",
    "['FP', 'EKG']",
    "[[ecg,\tFP1\r]]",
    "",
    ",",
    "Ä,N,T",
    "' ECG ',O",
    "[ECG],[EKG]",
]


def _random_time_offset(rng: random.Random) -> float:
    """Return an offset in seconds. Offsets often collide or differ by a microsecond, a second or the horizon."""
    return (
        rng.choice([0, 3600, 7200])
        + rng.randint(-4, 4)
        + rng.choice([0, 0, 0, 0.5, 1e-6, -1e-6])
    )


def _recordings(rng: random.Random) -> tuple[list, list]:
    signal_rng = np.random.default_rng(0)
    rates_and_lengths = [
        (256, 512),
        (512, 1023),
        (768, 1535),
        (1024, 1020),
        (256, 28),
        (256, 27),
        (2048, 4100),
        (256, 0),
    ]
    samples, files = [], []

    def add_recording(patient_id: int, content, **overrides) -> None:
        samples.append(
            sample(
                len(samples) + 1,
                patient_id,
                **{"start": _random_time_offset(rng), **overrides},
            )
        )
        if content != "absent":
            files.append(
                make_file_row(samples[-1]["data_file"], content, rng.randint(-5, 5))
            )

    for patient_id in (102, 202):
        for (rate, n_frames), electrode_names in zip(
            rates_and_lengths, rng.sample(_ELECTRODE_NAMES, len(_ELECTRODE_NAMES))
        ):
            content = raw(signal_rng.integers(0, 65536, (n_frames, 2)))
            add_recording(
                patient_id,
                content,
                sample_freq=rate,
                num_samples=n_frames,
                elec_names=electrode_names,
            )
    valid_content = raw(signal_rng.integers(0, 65536, (600, 2)))
    add_recording(102, raw(np.zeros((256, 2))))
    add_recording(102, valid_content, conversion_factor=-0.5)
    add_recording(202, valid_content, conversion_factor=float("nan"))
    add_recording(202, "absent", data_file=samples[0]["data_file"])
    error_cases = [
        (None, {}),
        ("absent", {}),
        (valid_content, {"sample_bytes": 4}),
        (valid_content[:-1], {}),
        (valid_content, {"num_channels": 0}),
    ]
    error_cases += [
        (valid_content, {}),
        (valid_content, {"sample_freq": 1000}),
        (valid_content, {}),
        (valid_content, {"sample_freq": 0}),
    ]
    for i, (content, overrides) in enumerate(error_cases):
        add_recording(303, content, start=i // 2, **overrides)
    for patient_id in (402, 502, 902):
        add_recording(
            patient_id, valid_content, sample_freq=rng.choice([200, 256, -256])
        )
    add_recording(
        402,
        valid_content,
        num_samples=2**31 - 1,
        num_channels=2**31 - 1,
        sample_bytes=4,
    )
    add_recording(402, valid_content, num_channels=-2)
    for _ in range(40):
        duration = rng.choice([-5, 0, 1, 2, 3, 3535, 3540, 3600, 9000])
        add_recording(
            rng.choice([103, 702]),
            "absent",
            duration_in_sec=duration,
            rec_id=rng.randint(1, 2),
        )
    for start in (-(10**10), 20000, 20062, 20124.000001):
        add_recording(103, "absent", start=start)
    files.append(make_file_row("inv/pat_102/adm_1/rec_1/9.data.partial", b"\0"))
    return samples, files


def _generate_chunks(rng: random.Random) -> list[dict]:
    def maybe_replace(default, *edge_values):
        return rng.choice(edge_values) if rng.random() < 0.06 else default

    edge_payloads = [
        None,
        b"",
        b"abc",
        packed([1.5]),
        packed([0.0, -0.0]),
        packed([np.nan, 2, np.inf, -3]),
        packed([np.nan]),
    ]
    edge_payloads += [
        packed([0.1] * 64),
        packed([np.inf] + [1] * 63),
        packed(range(300)),
        bytes(509),
    ]
    return [
        {
            "id": rng.choice([-(2**40), 0, 2**14 - 200, 2**33]) + i,
            "patient_id": maybe_replace(
                rng.choice([102, 103, 103, 202, 502, 602, 702, 902]), None
            ),
            "seizure_state": maybe_replace(rng.choice([0, 0, 1, 2]), None, -1, 3),
            "data_type": maybe_replace(rng.randint(0, 3), None, 9),
            "data": (
                edge_payloads[i]
                if i < len(edge_payloads)
                else packed([rng.random() for _ in range(64)])
            ),
            "sample_id": maybe_replace(rng.choice([1, 2, 40, 41, 42, 43]), None, 9999),
            "chunk_index": maybe_replace(rng.randint(0, 10), None, -1),
            "channel_index": maybe_replace(rng.randint(0, 1), None, -1, 7),
            "chunk_start_ts": maybe_replace(
                timestamp_at(_random_time_offset(rng)), None, timestamp_at(-(10**10))
            ),
        }
        for i in [*range(len(edge_payloads)), *range(100, 500)]
    ]


def _headers() -> list[dict]:
    invalid_overrides = [
        {"start_ts": "2021-02-30 00:00:00"},
        {"start_ts": "2021-01-01"},
        {"start_ts": "2021-01-01 24:00:00"},
        {"start_ts": "2021-01-01 23:59:60"},
        {"start_ts": "2021-01-01 00:00:00.1234567"},
        {"num_samples": "lots", "duration_in_sec": "1.0"},
        {"sample_freq": "２５６"},
        {"num_channels": 3},
        {"num_channels": None, "elec_names": None},
        {"adm_id": 2**63, "num_samples": 2**31},
        {"rec_id": "see=log", "duration_in_sec": ""},
        {"rec_id": "1\u0085"},
    ]
    edge_case_overrides = [
        {"conversion_factor": "0,5", "sample_bytes": "two"},
        {"conversion_factor": "1e999", "sample_bytes": None},
        {"conversion_factor": "-.5E+1", "duration_in_sec": "+0007", "adm_id": -(2**63)},
        {"conversion_factor": "1d", "elec_names": "[ 'A' ,, 'ECG']"},
        {"conversion_factor": "5.", "elec_names": "", "num_channels": 1},
    ]
    texts = [
        make_header(3660, **overrides)
        for overrides in invalid_overrides + edge_case_overrides
    ] + [None, "", make_header()[:40]]
    texts.append(
        make_header().replace("=", " \t= ").replace("\n", " \r\n ")
        + "#num_channels=9\nREC_ID=x\n\nrec_id=8"
    )
    files = [
        make_file_row(f"inv/pat_1002/adm_1/rec_1/{i}.head", text)
        for i, text in enumerate(texts)
    ]
    patient_dirs = [
        "inv/pat_102",
        "inv/pat_103",
        "surf30/pat_202",
        "surf30/pat_303",
        "inv/pat_502",
        "inv/pat_902",
    ]
    patient_dirs += [
        "inv/pat_1103",
        "old_inv/pat_01103",
        "trial/pat_1002",
        "inv/pat_x1",
        "inv/Pat_5",
        "inv/pat_" + "9" * 19,
    ]
    patient_dirs += ["x surf30/pat_1202"]
    files += [
        make_file_row(f"{patient_dir}/adm_1/rec_1/1.head", make_header(-7), 1)
        for patient_dir in patient_dirs
    ]
    relative_paths = [
        "adm_/rec_ü.head/.head",
        "adm_1/1.head",
        "adm_1/rec_1/a/1.head",
        "adm_1/rec_1/1.HEAD",
        "adm_1/rec_1/1.head\n",
    ]
    return (
        files
        + [
            make_file_row(f"inv/pat_1002/{path}", make_header())
            for path in relative_paths
        ]
        + [make_file_row("inv/pat_7", make_header())]
    )


def _lists() -> list[dict]:
    lines = [
        "# onset offset",
        f"{timestamp_at(3661)} {timestamp_at(3662)} 1 2",
        f" \t{timestamp_at(3661)}.0\t\t{timestamp_at(3662)}  +1 -2\r",
        f"{timestamp_at(10)} {timestamp_at(5)} 0 0",
        "",
        f"{timestamp_at(1)} {timestamp_at(2)} 1",
        f"{timestamp_at(1)} {timestamp_at(2)} 1 2 3",
        f"{timestamp_at(1)} {timestamp_at(2)} 1 2",
        f"2021-96-01 00:00:00 {timestamp_at(2)} x 2",
        f"{timestamp_at(1)} {timestamp_at(2)} 2147483648 2",
    ]
    text = "\n".join(lines)
    content_by_dir = {
        "inv/pat_1002": text,
        "inv/pat_102": text,
        "old/pat_0102": text,
        "inv/pat_103": None,
    }
    content_by_dir |= {
        "surf30/pat_202": "",
        "surf30/pat_303": text,
        "inv/pat_1002/drafts": text,
        "inv/pat_1302": text,
    }
    return [
        make_file_row(f"{directory}/seizure_list", content)
        for directory, content in content_by_dir.items()
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    samples, signal_files = _recordings(rng)
    for base_path in (
        "inv/pat_1002/adm_1/rec_1/15",
        "inv/pat_1002/adm_1/rec_1/12",
        "x surf30/pat_1202/adm_1/rec_1/1",
    ):
        signal_files.append(
            make_file_row(f"{base_path}.data", raw(np.full((600, 2), [3, 4])))
        )
    seizures = [
        make_seizure(
            100 - i, rng.choice([102, 103, 202, 902]), _random_time_offset(rng), 0
        )
        for i in range(24)
    ]
    for seizure in seizures:
        seizure["offset_ts"] = seizure["onset_ts"] + (
            timestamp_at(rng.choice([-2, -1, -0.5, 0, 1, 2.5])) - timestamp_at(0)
        )
    seizures += [
        {**seizures[0], "id": 1},
        make_seizure(2, 102, 10, 5),
        make_seizure(3, 103, -(10**10) + 1, -(10**10) + 2),
    ]
    seizures += [
        {**make_seizure(4, 702, 3601, 0), "offset_ts": datetime(9999, 12, 31)},
        make_seizure(5, 702, 3, 3602),
    ]
    chunks = _generate_chunks(rng)
    fetched_dirs = [
        "inv_30/A_1",
        "inv_30/B_1_b",
        "inv/_1",
        "surf30/A_3",
        "surf30/A_03",
        "inv_30/A_11",
        "new/A_1",
        "inv/A1",
    ]
    fetched_dirs += ["inv/A_1x", "inv/a/A_1"]
    list_entries = [
        ("keep", 102),
        ("keep", None),
        ("Keep", 103),
        ("keep", 5),
        ("study", 103),
        ("study", 103),
        ("study", None),
    ]
    list_entries += [
        ("remove", 902),
        ("remove", 103),
        ("remove", 103),
        ("remove", 802),
        ("remove", None),
        ("remove ", 102),
    ]
    requested_chunk_ids = [None, 77777, *(chunk["id"] for chunk in chunks[:20])]
    dataset_names = {
        1: "inv",
        2: "surf",
        3: "inv",
        4: "Surf",
        5: None,
        7: "",
        8: "surf",
    }
    return {
        "datasets": [
            {"id": dataset_id, "name": name}
            for dataset_id, name in dataset_names.items()
        ],
        "patients": [
            {"id": patient_id, "dataset_id": dataset_id}
            for patient_id, dataset_id in _PATIENT_DATASET_IDS.items()
        ],
        "samples": samples,
        "seizures": seizures,
        "data_chunks": chunks,
        "header_files": _headers(),
        "seizure_lists": _lists(),
        "signal_files": signal_files,
        "fetched_lists": [
            make_file_row(
                f"{directory}/seizure_list", rng.choice([None, "é"]), rng.randint(0, 1)
            )
            for directory in fetched_dirs
        ],
        "patient_lists": [
            {"list_name": name, "patient_id": patient_id}
            for name, patient_id in list_entries
        ],
        "chunk_requests": [
            {
                "request_id": rng.randint(1, 3),
                "chunk_id": rng.choice(requested_chunk_ids),
            }
            for _ in range(80)
        ],
    }
