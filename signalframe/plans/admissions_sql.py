"""DuckDB reference query for `plans.admissions`."""

from signalframe.plans.shared_sql import NAMED_PATIENTS_CTE, patient_list_sql
from signalframe.plans.timeline_sql import LOCATE_SEIZURES

QUERY_STORE_SQL = f"""
WITH {NAMED_PATIENTS_CTE},
owned (patient_id, sample_id, kind) AS (
    SELECT pat_id, id, 'sample' FROM samples
    UNION ALL SELECT pat_id, sample_id, 'seizure' FROM ({LOCATE_SEIZURES})
    UNION ALL SELECT patient_id, sample_id, 'chunk' FROM data_chunks)
SELECT patient_id, adm_id, dataset, count(*) FILTER (kind = 'sample') AS n_samples,
       count(*) FILTER (kind = 'seizure') AS n_seizures, count(*) FILTER (kind = 'chunk') AS n_chunks
FROM owned LEFT JOIN (FROM samples WHERE pat_id NOT IN {patient_list_sql("remove")}) ON id = sample_id
LEFT JOIN named_patients USING (patient_id)
WHERE (patient_id IN {patient_list_sql("remove")}) IS NOT TRUE GROUP BY ALL"""
