"""Table schemas and the enum codes stored in their columns.

A *sample* is one recording file, a *frame* is one time step across all its channels, and a *chunk* is one window
(one second by default) of one channel.
"""

Columns = dict[str, str]

# Values of data_chunks.seizure_state: seizure-free, during a seizure, and preceding a seizure.
NONE, ICTAL, PREICTAL = 0, 1, 2
STATES = (NONE, ICTAL, PREICTAL)
TRAINING_STATES = (NONE, PREICTAL)

# Values of data_chunks.data_type.
INTRACRANIAL_EEG = 0
ECG = 1
EKG = 2
SURFACE_EEG = 3
SIGNAL_TYPES = (INTRACRANIAL_EEG, ECG, EKG, SURFACE_EEG)

# Length of the preictal period before a seizure onset, in seconds.
HORIZON_SEC = 3600

CATALOG_TABLES: dict[str, Columns] = {
    "datasets": {"id": "bigint", "name": "string"},
    "patients": {"id": "bigint", "dataset_id": "bigint"},
    "samples": {
        "id": "bigint",
        "start_ts": "timestamp_ntz",
        "num_samples": "int",
        "sample_freq": "int",
        "conversion_factor": "double",
        "num_channels": "int",
        "elec_names": "string",
        "pat_id": "bigint",
        "adm_id": "bigint",
        "rec_id": "bigint",
        "duration_in_sec": "int",
        "sample_bytes": "int",
        "data_file": "string",
    },
    "seizures": {
        "id": "bigint",
        "pat_id": "bigint",
        "onset_ts": "timestamp_ntz",
        "offset_ts": "timestamp_ntz",
        "onset_sample": "int",
        "offset_sample": "int",
    },
}

CHUNK_COLUMNS: Columns = {
    "id": "bigint",
    "patient_id": "bigint",
    "seizure_state": "int",
    "data_type": "smallint",
    "data": "binary",
    "sample_id": "bigint",
    "chunk_index": "int",
    "channel_index": "int",
    "chunk_start_ts": "timestamp_ntz",
}

STORE_TABLES: dict[str, Columns] = {**CATALOG_TABLES, "data_chunks": CHUNK_COLUMNS}

# Maps each table's foreign key columns to the tables they reference.
FOREIGN_KEYS: dict[str, dict[str, str]] = {
    "datasets": {},
    "patients": {"dataset_id": "datasets"},
    "samples": {"pat_id": "patients"},
    "seizures": {"pat_id": "patients"},
    "data_chunks": {"patient_id": "patients", "sample_id": "samples"},
}

# Auxiliary tables stored alongside the five core tables: quarantine tables, reports and streaming outputs.
SIDE_TABLES: dict[str, Columns] = {
    "rejected_files": {
        "path": "string",
        "line_no": "int",
        "reason": "string",
        "detail": "string",
    },
    "rejected_chunks": CHUNK_COLUMNS,
    "load_report": {
        "sample_id": "bigint",
        "patient_id": "bigint",
        "data_file": "string",
        "fault": "string",
        "action": "string",
    },
    "loaded_samples": {"sample_id": "bigint", "patient_id": "bigint"},
    "untraced_patients": {
        "patient_id": "bigint",
        "n_places": "bigint",
        "n_old_chunks": "bigint",
    },
    "header_progress": {
        "patient_id": "bigint",
        "n_accepted": "bigint",
        "n_rejected": "bigint",
        "recorded_sec": "bigint",
        "first_start_ts": "timestamp_ntz",
        "last_start_ts": "timestamp_ntz",
    },
    "ready_recordings": {
        "stem": "string",
        "ready_ts": "timestamp_ntz",
        "wait_us": "bigint",
        "data_bytes": "bigint",
    },
    "waiting_files": {
        "stem": "string",
        "header_ts": "timestamp_ntz",
        "signal_ts": "timestamp_ntz",
        "data_bytes": "bigint",
        "folder_group": "int",
    },
    "sessions": {
        "pat_id": "bigint",
        "start_ts": "timestamp_ntz",
        "end_ts": "timestamp_ntz",
        "n_files": "bigint",
        "recorded_sec": "bigint",
    },
    "chunk_counts": {
        "patient_id": "bigint",
        "hour_ts": "timestamp_ntz",
        "data_type": "smallint",
        "seizure_state": "int",
        "n_chunks": "bigint",
        "max_id": "bigint",
        "patient_group": "int",
    },
    "chunk_labels": {
        "id": "bigint",
        "patient_id": "bigint",
        "chunk_start_ts": "timestamp_ntz",
        "state": "int",
        "day_group": "int",
    },
}

ALL_TABLES = {**STORE_TABLES, **SIDE_TABLES}

# Partition columns of tables that streaming jobs overwrite, so a micro-batch rewrites only the affected partitions.
SIDE_TABLE_PARTITION_KEYS = {
    "waiting_files": ("folder_group",),
    "chunk_counts": ("patient_group",),
    "chunk_labels": ("day_group",),
}

# Sort columns within each partition, for tables that are not sorted by ID alone.
SORT_ORDERS = {
    "data_chunks": ("patient_id",),
    "chunk_counts": ("patient_id", "hour_ts"),
    "chunk_labels": ("patient_id", "chunk_start_ts"),
}

TEXT_FILE_COLUMNS: Columns = {
    "path": "string",
    "modified_ts": "timestamp_ntz",
    "content": "string",
}

INPUT_TABLES: dict[str, Columns] = {
    "header_files": TEXT_FILE_COLUMNS,
    "seizure_lists": TEXT_FILE_COLUMNS,
    "fetched_lists": TEXT_FILE_COLUMNS,
    "signal_files": {**TEXT_FILE_COLUMNS, "content": "binary"},
    "patient_lists": {"list_name": "string", "patient_id": "bigint"},
    "chunk_requests": {"request_id": "bigint", "chunk_id": "bigint"},
}

# Partition columns for each supported layout of the chunk table.
BY_TYPE = ("data_type",)
BY_STATE_TYPE = ("seizure_state", "data_type")
BY_PATIENT = ("patient_id",)
BY_PATIENT_STATE_TYPE = ("patient_id", "seizure_state", "data_type")


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# Reading with an explicit schema avoids schema inference, which reads the files before Spark can plan the query.
SCHEMAS = {
    name: to_ddl(columns) for name, columns in {**STORE_TABLES, **INPUT_TABLES}.items()
}
