"""DuckDB reference queries for `plans.catalog`."""

from signalframe.plans.shared_sql import (
    DATA_FILE,
    DELIVERY_CTE,
    FOLDERS_CTE,
    HEADERS_CTE,
    IS_HEADER,
    NAMED_PATIENTS_CTE,
    PATIENT_ID,
    SEIZURE_LINES_CTE,
    parse_electrodes_sql,
    signal_type_sql,
)

DISCOVER_PATIENTS = f"WITH {FOLDERS_CTE} SELECT folder, patient_id, dataset, status, n_files, has_list FROM folders"

DISCOVER_RECORDINGS = f"""
SELECT h.*, f.path IS NOT NULL AS has_data, octet_length(f.content) AS data_bytes
FROM (SELECT path, {PATIENT_ID} AS patient_id, {DATA_FILE} AS data_file FROM header_files WHERE {IS_HEADER}) h
LEFT JOIN signal_files f ON f.path = h.data_file"""

READ_HEADERS = f"WITH {HEADERS_CTE} SELECT * FROM headers"

VALIDATE_HEADERS = f"""
WITH {HEADERS_CTE},
checks AS (
    SELECT path,
           unnest(['start_ts', 'num_samples', 'sample_freq', 'num_channels', 'duration_in_sec', 'adm_id', 'rec_id',
                   'elec_names']) AS field,
           unnest([start_ts IS NULL, num_samples IS NULL, sample_freq IS NULL, num_channels IS NULL,
                   duration_in_sec IS NULL, adm_id IS NULL, rec_id IS NULL,
                   len(string_split(elec_names, ',')) < num_channels]) AS faulty
    FROM typed_headers)
SELECT path, field,
       CASE WHEN raw_value IS NULL THEN 'missing' WHEN field = 'elec_names' THEN 'too_few' ELSE 'mistyped' END
           AS problem,
       raw_value
FROM checks LEFT JOIN header_values USING (path, field) WHERE faulty OR raw_value IS NULL"""

READ_SEIZURE_LISTS = f"""
WITH {SEIZURE_LINES_CTE}
SELECT path, line_no, patient_id, status,
       if(status = 'ok', onset_ts, NULL) AS onset_ts, if(status = 'ok', offset_ts, NULL) AS offset_ts,
       if(status = 'ok', onset_sample, NULL) AS onset_sample, if(status = 'ok', offset_sample, NULL) AS offset_sample
FROM seizure_lines"""

INGEST_METADATA = f"""
WITH {DELIVERY_CTE}
SELECT patient_id, dataset,
       (SELECT count(*) FROM delivered_samples WHERE pat_id = patient_id) AS n_samples,
       (SELECT coalesce(sum(duration_in_sec), 0)::BIGINT FROM delivered_samples WHERE pat_id = patient_id)
           AS recorded_sec,
       (SELECT count(*) FROM delivered_seizures WHERE pat_id = patient_id) AS n_seizures,
       (SELECT min(start_ts) FROM delivered_samples WHERE pat_id = patient_id) AS first_start_ts,
       (SELECT min(onset_ts) FROM delivered_seizures WHERE pat_id = patient_id) AS first_onset_ts
FROM folders WHERE status = 'ok'"""

_REGISTRATIONS = f"""{NAMED_PATIENTS_CTE},
registrations AS (
    SELECT f.patient_id, folder, f.dataset, p.dataset_id,
           CASE WHEN p.patient_id IS NULL THEN 'new' WHEN p.dataset = f.dataset THEN 'known' ELSE 'conflict' END
               AS action
    FROM folders f LEFT JOIN named_patients p ON p.patient_id = f.patient_id WHERE status = 'ok')"""

REGISTER_PATIENTS = f"""
WITH {FOLDERS_CTE}, {_REGISTRATIONS},
all_datasets AS (
    SELECT id, name FROM datasets UNION ALL
    SELECT (SELECT coalesce(max(id), 0) FROM datasets) + row_number() OVER (ORDER BY dataset), dataset
    FROM (SELECT dataset FROM registrations WHERE action = 'new' EXCEPT SELECT name FROM datasets))
SELECT patient_id, folder, dataset, action,
       if(action = 'new', (SELECT min(id) FROM all_datasets WHERE name = dataset), dataset_id) AS dataset_id
FROM registrations"""

MERGE_METADATA = f"""
WITH {DELIVERY_CTE}, {_REGISTRATIONS},
merged AS (SELECT * FROM registrations WHERE action <> 'conflict'),
sent AS (SELECT * FROM delivered_samples WHERE pat_id IN (SELECT patient_id FROM merged)),
all_samples AS (
    SELECT pat_id, coalesce(sent.start_ts, samples.start_ts) AS start_ts,
           sent.id IS NOT NULL AND samples.id IS NOT NULL AS updated, samples.id IS NULL AS inserted
    FROM samples FULL JOIN sent USING (pat_id, data_file)),
revised AS (
    SELECT patient_id FROM merged
    WHERE folder || '/seizure_list' IN (SELECT path FROM seizure_lists WHERE content IS NOT NULL)),
all_seizures AS (
    SELECT pat_id FROM seizures WHERE pat_id NOT IN (FROM revised)
    UNION ALL SELECT pat_id FROM delivered_seizures WHERE pat_id IN (FROM revised))
SELECT patient_id, CASE action WHEN 'new' THEN 'inserted' WHEN 'known' THEN 'merged' ELSE 'untouched' END AS action,
       count(*) FILTER (updated) AS n_updated, count(*) FILTER (inserted) AS n_inserted, count(pat_id) AS n_samples,
       (SELECT count(*) FROM all_seizures z WHERE z.pat_id = patient_id) AS n_seizures,
       min(start_ts) AS first_start_ts
FROM (SELECT id AS patient_id FROM patients UNION SELECT patient_id FROM merged)
LEFT JOIN merged USING (patient_id) LEFT JOIN all_samples ON pat_id = patient_id
GROUP BY patient_id, action"""

APPEND_SEIZURES = f"""
WITH {SEIZURE_LINES_CTE}
SELECT *, false AS is_new FROM seizures
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM seizures) + row_number() OVER (ORDER BY path, line_no),
       patient_id, onset_ts, offset_ts, onset_sample, offset_sample, true
FROM seizure_lines WHERE status = 'ok' AND patient_id IN (SELECT id FROM patients)"""

ROUTE_ANNOTATIONS = """
WITH cases AS (
    SELECT path, modified_ts, string_split(path, '/') AS segments, split_part(segments[2], '_', 2) AS number,
           len(segments) = 3 AND segments[1] <> '' AND segments[3] = 'seizure_list'
               AND regexp_full_match(number, '[0-9]+') AS well_formed,
           if(segments[1] = 'inv_30', 'inv', segments[1]) || '/pat_' || number AS stem
    FROM fetched_lists),
targets AS (
    SELECT path, modified_ts, well_formed,
           CASE WHEN NOT well_formed THEN NULL
                WHEN EXISTS (FROM header_files h WHERE starts_with(h.path, stem || '02/')) THEN stem || '02'
                WHEN EXISTS (FROM header_files h WHERE starts_with(h.path, stem || '03/')) THEN stem || '03'
           END || '/seizure_list' AS target_path
    FROM cases)
SELECT path,
       CASE WHEN NOT well_formed THEN 'bad_name' WHEN target_path IS NULL THEN 'no_patient'
            WHEN row_number() OVER (PARTITION BY target_path ORDER BY modified_ts DESC, path DESC) > 1
            THEN 'superseded' ELSE 'routed' END AS status,
       target_path
FROM targets"""

CLASSIFY_CHANNELS = f"""
WITH {NAMED_PATIENTS_CTE},
channels AS (
    SELECT id AS sample_id, generate_subscripts(names, 1)::INT - 1 AS channel_index, unnest(names) AS electrode,
           pat_id, num_channels
    FROM (SELECT *, {parse_electrodes_sql("elec_names")} AS names FROM samples))
SELECT sample_id, channel_index, electrode, dataset, {signal_type_sql("electrode")} AS data_type
FROM channels LEFT JOIN named_patients ON patient_id = pat_id WHERE channel_index < num_channels"""

ATTACH_ELECTRODES = f"""
WITH {NAMED_PATIENTS_CTE}
SELECT c.id, rec_id, data_file, if(channel_index >= 0, names[channel_index::BIGINT + 1], NULL) AS electrode, dataset
FROM data_chunks c
LEFT JOIN (SELECT *, {parse_electrodes_sql("elec_names")} AS names FROM samples) s ON s.id = c.sample_id
LEFT JOIN named_patients USING (patient_id)"""
