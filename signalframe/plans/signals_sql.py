"""DuckDB reference queries for `plans.signals`, limited to results that do not depend on filtered signal values."""

from signalframe.plans.shared_sql import (
    DELIVERY_CTE,
    NAMED_PATIENTS_CTE,
    parse_electrodes_sql,
    signal_type_sql,
    seizure_state_sql,
)


def _load_chunks_sql(
    samples: str,
    patients: str,
    seizures: str,
    loaded: str = "status = 'ok'",
    rate: int = 256,
    seconds: int = 1,
    horizon: int = 3600,
) -> str:
    """Build the CTEs `budget` (load status per delivered recording) and `new_chunks` (chunks without payloads)."""
    return f"""checked AS (
    SELECT s.*, dataset, f.path IS NOT NULL AS arrived, octet_length(content) AS n_bytes,
           CASE WHEN content IS NULL THEN 'missing' WHEN sample_bytes <> 2 THEN 'width'
                WHEN num_channels < 1 OR n_bytes % (2 * num_channels::BIGINT) <> 0 THEN 'frames'
                WHEN sample_freq <= 0 OR sample_freq % {rate} <> 0 THEN 'rate'
                WHEN n_bytes // 2 // num_channels < 28 THEN 'short'
                WHEN len(string_split(elec_names, ',')) < num_channels THEN 'names'
                WHEN dataset IS NULL OR dataset NOT IN ('inv', 'surf') THEN 'dataset' END AS fault
    FROM {samples} s LEFT JOIN signal_files f ON f.path = data_file LEFT JOIN {patients} ON patient_id = pat_id),
budget AS (
    SELECT id AS sample_id, pat_id AS patient_id, *,
           CASE WHEN count(fault) OVER (PARTITION BY pat_id ORDER BY start_ts, id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 5 THEN 'skipped'
                WHEN fault IS NOT NULL THEN 'failed' ELSE 'ok' END AS status
    FROM checked QUALIFY bool_or(arrived) OVER (PARTITION BY pat_id)),
new_windows AS (
    SELECT *, start_ts + to_seconds({seconds} * chunk_index) AS chunk_start_ts, {parse_electrodes_sql("elec_names")} AS names
    FROM (SELECT *, ceil(n_bytes / 2 / num_channels / (sample_freq / {rate}))::BIGINT AS n_frames,
                 unnest(range(n_frames // {rate * seconds})) AS chunk_index
          FROM budget WHERE {loaded})),
new_chunks AS (
    SELECT sample_id, chunk_index::INT AS chunk_index, channel::INT AS channel_index, patient_id,
           names[channel + 1] AS electrode, chunk_start_ts, seizure_state, {signal_type_sql("electrode")} AS data_type
    FROM (SELECT *, {seizure_state_sql("w", seizures, str(horizon), seconds)} AS seizure_state,
                 unnest(range(num_channels)) AS channel
          FROM new_windows w))"""


_LOAD = (
    f"{NAMED_PATIENTS_CTE}, {_load_chunks_sql('samples', 'named_patients', 'seizures')}"
)

ERROR_BUDGET = f"WITH {_LOAD} SELECT sample_id, patient_id, fault, status FROM budget"

INGESTED_CHUNK_KEYS = f"WITH {_LOAD} FROM new_chunks"

SLOW_WINDOW_KEYS = f"""
WITH {NAMED_PATIENTS_CTE}, {_load_chunks_sql("samples", "named_patients", "seizures", rate=64, seconds=2, horizon=1800)}
SELECT *, 128 AS n_values FROM new_chunks"""

UNBUDGETED_LOAD = f"{NAMED_PATIENTS_CTE}, {_load_chunks_sql('samples', 'named_patients', 'seizures', loaded='fault IS NULL')}"

ARRIVED_RECORDING_COUNTS = f"""
WITH {UNBUDGETED_LOAD}
SELECT sample_id, budget.patient_id, fault, count(*) FILTER (seizure_state = 0) AS n_none,
       count(*) FILTER (seizure_state = 1) AS n_ictal, count(*) FILTER (seizure_state = 2) AS n_preictal
FROM budget LEFT JOIN new_chunks USING (sample_id) WHERE arrived GROUP BY ALL"""

REBUILT_CHUNK_COUNTS = f"""
WITH {DELIVERY_CTE}, new_patients AS (SELECT patient_id, dataset FROM folders WHERE status = 'ok'),
{_load_chunks_sql("delivered_samples", "new_patients", "delivered_seizures")}
SELECT patient_id, data_type, seizure_state, dataset, count(sample_id) AS n_chunks,
       count(DISTINCT sample_id) AS n_samples
FROM new_patients LEFT JOIN new_chunks USING (patient_id) GROUP BY ALL"""

EXTENDED_STORE_COUNTS = f"""
WITH {DELIVERY_CTE}, new_patients AS (SELECT patient_id, dataset FROM folders WHERE status = 'ok'),
{_load_chunks_sql("delivered_samples", "new_patients", "delivered_seizures")},
stored AS (
    SELECT 'samples' AS table_name, pat_id AS patient_id, id FROM samples
    UNION ALL SELECT 'seizures', pat_id, id FROM seizures
    UNION ALL SELECT 'data_chunks', patient_id, id FROM data_chunks),
erased AS (SELECT patient_id FROM stored QUALIFY id = max(id) OVER (PARTITION BY table_name)),
added AS (
    SELECT 'samples' AS table_name, pat_id AS patient_id FROM delivered_samples
    UNION ALL SELECT 'seizures', pat_id FROM delivered_seizures
    UNION ALL SELECT 'data_chunks', patient_id FROM new_chunks)
SELECT table_name, patient_id, count(id) AS n_before,
       count(id) FILTER ((patient_id IN (FROM erased)) IS NOT TRUE) AS n_kept, count(*) - count(id) AS n_added
FROM (FROM stored UNION ALL SELECT *, NULL FROM added WHERE patient_id NOT IN (SELECT id FROM patients))
GROUP BY table_name, patient_id"""

RESUME_SIGNAL_COUNTS = f"""
WITH {_LOAD},
done AS (SELECT DISTINCT sample_id FROM data_chunks WHERE sample_id IS NOT NULL),
final AS (
    SELECT sample_id, seizure_state, 1 AS one FROM data_chunks
    UNION ALL SELECT sample_id, seizure_state, 1 FROM new_chunks WHERE sample_id NOT IN (FROM done))
SELECT sample_id, patient_id,
       CASE WHEN sample_id IN (FROM done) THEN 'kept' WHEN status = 'ok' THEN 'loaded' ELSE status END AS action,
       count(one) AS n_chunks, count(*) FILTER (seizure_state = 1) AS n_ictal,
       count(*) FILTER (seizure_state = 2) AS n_preictal
FROM budget LEFT JOIN final USING (sample_id) GROUP BY sample_id, patient_id, status"""

REPLACE_PATIENT_CHUNKS = f"""
WITH {_LOAD}
SELECT patient_id, seizure_state, data_type, true AS replaced, count(*) AS n_chunks, count(*) * 256 AS n_values
FROM new_chunks GROUP BY patient_id, seizure_state, data_type
UNION ALL
SELECT patient_id, seizure_state, data_type, false, count(*), coalesce(sum(octet_length(data) // 8), 0)::BIGINT
FROM data_chunks ANTI JOIN budget USING (patient_id) GROUP BY patient_id, seizure_state, data_type"""

AUDIT_SIGNAL_FILES = """
SELECT path, id AS sample_id, octet_length(content) AS actual_bytes,
       TRY_CAST(num_samples::HUGEINT * num_channels * sample_bytes AS BIGINT) AS expected_bytes,
       CASE WHEN id IS NULL THEN 'uncatalogued' WHEN actual_bytes IS NULL OR expected_bytes IS NULL THEN 'unreadable'
            WHEN actual_bytes < expected_bytes THEN 'shorter' WHEN actual_bytes > expected_bytes THEN 'longer'
            ELSE 'match' END AS status
FROM signal_files
LEFT JOIN (FROM samples QUALIFY id = min(id) OVER (PARTITION BY data_file)) ON data_file = path"""

_READINGS = """readings AS (
    SELECT id AS sample_id, i // num_channels AS frame_index, (i % num_channels)::INT AS channel_index,
           ('0x' || word[3:4] || word[1:2])::INT AS reading, start_ts, sample_freq, conversion_factor
    FROM (SELECT *, unnest(range(octet_length(content) // 2)) AS i,
                 unnest(regexp_extract_all(hex(content), '....')) AS word
          FROM samples JOIN signal_files ON path = data_file
          WHERE sample_bytes = 2 AND num_channels >= 1 AND octet_length(content) % (2 * num_channels::BIGINT) = 0))"""

READ_SIGNAL = f"WITH {_READINGS} SELECT sample_id, frame_index, channel_index, reading FROM readings"

PROFILE_SIGNED_SIGNAL = f"""
WITH {_READINGS},
signed AS (
    SELECT *, if(reading >= 32768, reading - 65536, reading) AS r,
           lag(reading >= 32768) OVER (PARTITION BY sample_id, channel_index ORDER BY frame_index) AS was_negative
    FROM readings WHERE isfinite(conversion_factor))
SELECT sample_id, channel_index, count(*) AS n_frames, min(r * conversion_factor) AS min_value,
       max(r * conversion_factor) AS max_value, avg(r) * any_value(conversion_factor) AS mean_value,
       count(*) FILTER (r < 0) AS n_negative, count(*) FILTER ((r < 0) <> was_negative) AS n_sign_flips
FROM signed GROUP BY sample_id, channel_index"""

_LITTLE_ENDIAN = " || ".join(
    f"digits[{2 * byte - 1}:{2 * byte}]" for byte in range(8, 0, -1)
)

ENCODE_PAYLOAD = f"""
WITH {_READINGS}
SELECT sample_id, chunk_index, channel_index, start_ts + to_seconds(chunk_index) AS chunk_start_ts,
       start_ts + to_seconds(chunk_index + 1) AS chunk_end_ts,
       unhex(string_agg({_LITTLE_ENDIAN}, '' ORDER BY frame_index)) AS data
FROM (SELECT *, (frame_index // sample_freq)::INT AS chunk_index, hex(reading::DOUBLE::BIT::BLOB) AS digits
      FROM readings WHERE sample_freq > 0)
GROUP BY sample_id, chunk_index, channel_index, start_ts, sample_freq HAVING count(*) = sample_freq"""
