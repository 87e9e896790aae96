"""DuckDB SQL equivalents of the queries in `plans.timeline`."""

from signalframe.plans.shared_sql import seizure_state_sql

_END = "(chunk_start_ts + INTERVAL 1 SECOND)"
_FILE_END = "(start_ts + to_seconds(greatest(duration_in_sec, 0)))"
_EARLIER = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_STATE_COUNTS = """count(*) FILTER (state = 0) AS n_none, count(*) FILTER (state = 1) AS n_ictal,
       count(*) FILTER (state = 2) AS n_preictal"""

MATCH_ICTAL = f"""
SELECT c.id, patient_id, count(*) AS n_seizures, first(z.id ORDER BY onset_ts, z.id) AS seizure_id
FROM data_chunks c JOIN seizures z ON pat_id = patient_id AND onset_ts <= {_END} AND offset_ts >= chunk_start_ts
GROUP BY ALL"""

MATCH_PREICTAL = f"""
SELECT c.id, patient_id, first(z.id ORDER BY onset_ts, z.id) AS seizure_id,
       min(epoch_us(onset_ts) - epoch_us({_END})) AS lead_us
FROM data_chunks c JOIN seizures z ON pat_id = patient_id AND onset_ts BETWEEN {_END} AND {_END} + INTERVAL 1 HOUR
GROUP BY ALL"""

LABEL_SEIZURE_STATE = f"""
WITH windows AS (
    SELECT id, pat_id AS patient_id, start_ts + to_seconds(unnest(range(duration_in_sec))) AS chunk_start_ts
    FROM samples)
SELECT id AS sample_id, pat_id AS patient_id, {_STATE_COUNTS}
FROM samples LEFT JOIN (SELECT id, {seizure_state_sql("w")} AS state FROM windows w) USING (id) GROUP BY ALL"""

HORIZON_SWEEP = f"""
WITH windows AS (
    SELECT patient_id, chunk_start_ts, unnest([300, 900, 1800, 3600, 7200]) AS horizon_sec
    FROM data_chunks WHERE patient_id IS NOT NULL AND chunk_start_ts IS NOT NULL)
SELECT patient_id, horizon_sec, {_STATE_COUNTS}
FROM (SELECT *, {seizure_state_sql("w", horizon="horizon_sec")} AS state FROM windows w) GROUP BY ALL"""

MIXED_WINDOWS = f"""
SELECT c.id, patient_id, seizure_state,
       bool_or(onset_ts > chunk_start_ts AND onset_ts < {_END}) AS has_onset,
       bool_or(offset_ts > chunk_start_ts AND offset_ts < {_END}) AS has_offset,
       bool_or(onset_ts - INTERVAL 1 HOUR > chunk_start_ts AND onset_ts - INTERVAL 1 HOUR < {_END}) AS has_horizon
FROM data_chunks c JOIN seizures ON pat_id = patient_id
GROUP BY ALL HAVING has_onset OR has_offset OR has_horizon"""

PATIENT_SEIZURES = """
SELECT id, pat_id, row_number() OVER w AS ordinal, onset_ts, offset_ts,
       epoch_us(offset_ts) - epoch_us(onset_ts) AS duration_us,
       epoch_us(onset_ts) - epoch_us(lag(offset_ts) OVER w) AS since_previous_us
FROM seizures WINDOW w AS (PARTITION BY pat_id ORDER BY onset_ts, id)"""

PATIENT_SAMPLES = f"""
SELECT id, pat_id, row_number() OVER w AS ordinal, start_ts, {_FILE_END} AS end_ts,
       epoch_us(start_ts) - epoch_us(lag({_FILE_END}) OVER w) AS gap_us,
       coalesce(sum(greatest(duration_in_sec, 0)) OVER (w {_EARLIER}), 0)::BIGINT AS recorded_before_sec
FROM samples WINDOW w AS (PARTITION BY pat_id ORDER BY start_ts, id)"""

RECORDING_CONTINUITY = f"""
WITH files AS (
    SELECT *, {_FILE_END} AS end_ts, epoch_us(start_ts) - epoch_us(max({_FILE_END}) OVER w) AS gap
    FROM samples WHERE duration_in_sec > 0
    WINDOW w AS (PARTITION BY pat_id, adm_id, rec_id ORDER BY start_ts, id {_EARLIER}))
SELECT pat_id, adm_id, rec_id, count(*) AS n_files, min(start_ts) AS start_ts, max(end_ts) AS end_ts,
       (epoch_us(max(end_ts)) - epoch_us(min(start_ts)) - coalesce(sum(gap) FILTER (gap > 0), 0))::BIGINT AS covered_us,
       count(*) FILTER (gap > 0) AS n_gaps, count(*) FILTER (gap < 0) AS n_overlaps,
       coalesce(max(gap) FILTER (gap > 0), 0) AS longest_gap_us
FROM files GROUP BY pat_id, adm_id, rec_id"""

LOCATE_SEIZURES = f"""
SELECT z.id AS seizure_id, z.pat_id, s.id AS sample_id, rec_id,
       ((epoch_us(onset_ts) - epoch_us(start_ts))::HUGEINT * sample_freq // 1000000)::BIGINT AS onset_frame,
       epoch_us(onset_ts) - epoch_us(origin) AS rec_offset_us
FROM seizures z
LEFT JOIN (SELECT *, min(start_ts) OVER (PARTITION BY pat_id, rec_id) AS origin FROM samples) s
       ON s.pat_id = z.pat_id AND sample_freq > 0 AND start_ts <= onset_ts AND onset_ts < {_FILE_END}
QUALIFY row_number() OVER (PARTITION BY z.id ORDER BY start_ts DESC, s.id) = 1"""

PREICTAL_COVERAGE = f"""
WITH pieces AS (
    SELECT z.id, s.id AS sample_id, epoch_us(greatest(start_ts, onset_ts - INTERVAL 1 HOUR)) AS low,
           epoch_us(least({_FILE_END}, onset_ts)) AS high
    FROM seizures z JOIN samples s USING (pat_id) WHERE low < high),
recorded AS (
    SELECT id, sum(greatest(high - greatest(low, reached), 0))::BIGINT AS recorded_us, count(*) AS n_samples
    FROM (SELECT *, max(high) OVER (PARTITION BY id ORDER BY low, sample_id {_EARLIER}) AS reached FROM pieces)
    GROUP BY id),
loaded AS (
    SELECT z.id, count(*) AS n_chunks, count(DISTINCT chunk_start_ts) AS n_windows
    FROM seizures z JOIN data_chunks ON patient_id = pat_id AND {_END} BETWEEN onset_ts - INTERVAL 1 HOUR AND onset_ts
    GROUP BY z.id)
SELECT id AS seizure_id, pat_id, coalesce(recorded_us, 0) AS recorded_us, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_chunks, 0) AS n_chunks, coalesce(n_windows, 0) AS n_windows
FROM seizures LEFT JOIN recorded USING (id) LEFT JOIN loaded USING (id)"""

STATE_EPISODES = """
WITH windows AS (
    SELECT patient_id, seizure_state, chunk_start_ts AS t, count(*) AS n FROM data_chunks
    WHERE patient_id IS NOT NULL AND chunk_start_ts IS NOT NULL AND seizure_state IN (0, 1, 2) GROUP BY ALL),
breaks AS (
    SELECT *, t > lag(t) OVER (PARTITION BY patient_id, seizure_state ORDER BY t) + INTERVAL 1 SECOND AS opens
    FROM windows)
SELECT patient_id, seizure_state, min(t) AS start_ts, max(t) + INTERVAL 1 SECOND AS end_ts, count(*) AS n_windows,
       sum(n)::BIGINT AS n_chunks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_id, seizure_state ORDER BY t) AS episode FROM breaks)
GROUP BY patient_id, seizure_state, episode"""
