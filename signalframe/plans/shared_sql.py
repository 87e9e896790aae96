"""DuckDB SQL fragments shared by the `_sql` modules. These are deliberately naive reference implementations."""

WHITESPACE_CHARS = "(' ' || chr(9) || chr(13))"
PATIENT_ID = (
    "TRY_CAST(regexp_extract(path, '^[^/]+/pat_([0-9]{1,18})(/|$)', 1) AS BIGINT)"
)
PATIENT_FOLDER = "split_part(path, '/', 1) || '/' || split_part(path, '/', 2)"
IS_HEADER = (
    "regexp_full_match(path, '[^/]+/pat_[0-9]{1,18}/adm_[^/]*/rec_[^/]*/[^/]*[.]head')"
)
DATA_FILE = "left(path, length(path) - 5) || '.data'"

NAMED_PATIENTS_CTE = """named_patients AS (
    SELECT p.id AS patient_id, p.dataset_id, d.name AS dataset
    FROM patients p LEFT JOIN datasets d ON d.id = p.dataset_id)"""


def patient_list_sql(list_name: str) -> str:
    return f"(SELECT patient_id FROM patient_lists WHERE list_name = '{list_name}' AND patient_id IS NOT NULL)"


def parse_integer_sql(expr: str, sql_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS {sql_type}) END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} > '0001' THEN TRY_CAST({expr} AS TIMESTAMP) END"


def parse_electrodes_sql(expr: str) -> str:
    return f"[replace(trim(piece, {WHITESPACE_CHARS}), '''', '') FOR piece IN string_split(trim({expr}, '[]'), ',')]"


def signal_type_sql(electrode: str) -> str:
    surface_electrodes = (
        "string_split('A AF C CP EMG EOG F FC FP FT I N O P PHO PO T TP', ' ')"
    )
    return f"""CASE WHEN dataset IS NULL OR dataset NOT IN ('inv', 'surf') THEN NULL
        WHEN {electrode} = 'ECG' THEN 1 WHEN {electrode} = 'EKG' THEN 2
        WHEN dataset = 'surf' OR list_contains({surface_electrodes}, {electrode}) THEN 3 ELSE 0 END::SMALLINT"""


def seizure_state_sql(
    alias: str, seizures: str = "seizures", horizon: str = "3600", window_sec: int = 1
) -> str:
    """Build the seizure state expression for table `alias`, which must have `patient_id` and `chunk_start_ts`."""
    patient_seizures = f"SELECT 1 FROM {seizures} z WHERE z.pat_id = {alias}.patient_id"
    start = f"{alias}.chunk_start_ts"
    end = f"{alias}.chunk_start_ts + INTERVAL {window_sec} SECOND"
    return f"""CASE WHEN EXISTS ({patient_seizures} AND z.onset_ts <= {end} AND z.offset_ts >= {start}) THEN 1
        WHEN EXISTS ({patient_seizures} AND z.onset_ts BETWEEN {end} AND {end} + to_seconds({horizon})) THEN 2 ELSE 0 END"""


_BIG_ENDIAN = " || ".join(
    f"data[8 * i + {byte}:8 * i + {byte}]" for byte in range(8, 0, -1)
)

# Explode each payload into one row per value, skipping payloads whose length is not a multiple of 8 bytes.
CHUNK_VALUES_CTE = f"""chunk_values AS (
    SELECT id, i + 1 AS position, ({_BIG_ENDIAN})::BIT::DOUBLE AS v
    FROM (SELECT id, data, unnest(range(octet_length(data) // 8)) AS i
          FROM data_chunks WHERE octet_length(data) % 8 = 0))"""

FOLDERS_CTE = f"""folder_files AS (
    SELECT {PATIENT_FOLDER} AS folder, {PATIENT_ID} AS patient_id,
           CASE WHEN ends_with(split_part(path, '/', 1), 'inv') THEN 'inv'
                WHEN ends_with(split_part(path, '/', 1), 'surf30') THEN 'surf' END AS dataset,
           count(*) AS n_files, bool_or(is_list AND path = {PATIENT_FOLDER} || '/seizure_list') AS has_list
    FROM (SELECT path, false AS is_list FROM header_files UNION ALL SELECT path, true FROM seizure_lists)
    WHERE len(string_split(path, '/')) >= 3 AND starts_with(split_part(path, '/', 2), 'pat_')
    GROUP BY ALL),
folders AS (
    SELECT *, CASE WHEN dataset IS NULL THEN 'unknown_dataset' WHEN patient_id IS NULL THEN 'bad_id'
                   WHEN EXISTS (SELECT 1 FROM folder_files o WHERE o.patient_id = f.patient_id
                                AND o.folder <> f.folder AND o.dataset IS NOT NULL) THEN 'repeated_id'
                   ELSE 'ok' END AS status
    FROM folder_files f)"""

HEADERS_CTE = f"""header_lines AS (
    SELECT path, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT path, string_split(content, chr(10)) AS lines FROM header_files)),
header_values AS (
    SELECT path, trim(split_part(line, '=', 1), {WHITESPACE_CHARS}) AS field,
           arg_max(trim(substr(line, strpos(line, '=') + 1), {WHITESPACE_CHARS}), line_no) AS raw_value
    FROM header_lines WHERE contains(line, '=') GROUP BY ALL),
typed_headers AS (
    SELECT path, {PATIENT_ID} AS patient_id, {parse_timestamp_sql("raw['start_ts']")} AS start_ts,
           {parse_integer_sql("raw['num_samples']")} AS num_samples, {parse_integer_sql("raw['sample_freq']")} AS sample_freq,
           CASE WHEN regexp_full_match(raw['conversion_factor'], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(raw['conversion_factor'] AS DOUBLE))
                THEN TRY_CAST(raw['conversion_factor'] AS DOUBLE) END AS conversion_factor,
           {parse_integer_sql("raw['num_channels']")} AS num_channels,
           array_to_string({parse_electrodes_sql("raw['elec_names']")}, ',') AS elec_names,
           {parse_integer_sql("raw['adm_id']", "BIGINT")} AS adm_id, {parse_integer_sql("raw['rec_id']", "BIGINT")} AS rec_id,
           {parse_integer_sql("raw['duration_in_sec']")} AS duration_in_sec,
           coalesce({parse_integer_sql("raw['sample_bytes']")}, 2) AS sample_bytes, {DATA_FILE} AS data_file
    FROM header_files
    LEFT JOIN (SELECT path, map(list(field), list(raw_value)) AS raw FROM header_values GROUP BY path) USING (path)
    WHERE {IS_HEADER}),
headers AS (
    SELECT * FROM typed_headers
    WHERE start_ts IS NOT NULL AND num_samples IS NOT NULL AND sample_freq IS NOT NULL AND adm_id IS NOT NULL
      AND rec_id IS NOT NULL AND duration_in_sec IS NOT NULL AND len(string_split(elec_names, ',')) >= num_channels)"""

SEIZURE_LINES_CTE = f"""list_lines AS (
    SELECT path, trim(unnest(lines), {WHITESPACE_CHARS}) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT path, string_split(content, chr(10)) AS lines FROM seizure_lists
          WHERE regexp_full_match(path, '[^/]+/pat_[0-9]{{1,18}}/seizure_list'))),
seizure_lines AS (
    SELECT path, line_no, {PATIENT_ID} AS patient_id,
           {parse_timestamp_sql("(t[1] || ' ' || t[2])")} AS onset_ts, {parse_timestamp_sql("(t[3] || ' ' || t[4])")} AS offset_ts,
           {parse_integer_sql("t[5]")} AS onset_sample, {parse_integer_sql("t[6]")} AS offset_sample,
           CASE WHEN len(t) <> 6 THEN 'token_count' WHEN onset_ts IS NULL OR offset_ts IS NULL THEN 'bad_time'
                WHEN onset_sample IS NULL OR offset_sample IS NULL THEN 'bad_number' ELSE 'ok' END AS status
    FROM (SELECT *, regexp_split_to_array(line, '[ \\t]+') AS t FROM list_lines
          WHERE line <> '' AND NOT starts_with(line, '#')))"""

# Recordings and seizures from the delivered patient folders that pass validation.
DELIVERY_CTE = f"""{FOLDERS_CTE}, {HEADERS_CTE}, {SEIZURE_LINES_CTE},
delivered_samples AS (
    SELECT row_number() OVER (ORDER BY path) AS id, patient_id AS pat_id, * EXCLUDE (patient_id, path)
    FROM headers WHERE {PATIENT_FOLDER} IN (SELECT folder FROM folders WHERE status = 'ok')),
delivered_seizures AS (
    SELECT patient_id AS pat_id, onset_ts, offset_ts FROM seizure_lines
    WHERE status = 'ok' AND {PATIENT_FOLDER} IN (SELECT folder FROM folders WHERE status = 'ok'))"""
