-- Parsed, checked lifecycle messages with reject reasons and redelivery marks.
WITH p AS (
    SELECT msg_id, queue, body,
           coalesce(json_type(CASE WHEN json_valid(body) THEN body END) = 'OBJECT', false) AS is_obj,
           CASE WHEN json_valid(body) THEN body END AS jb
    FROM bus_messages
),
f AS (
    SELECT *,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.event_type') END AS event_type,
           CASE WHEN is_obj AND (json_type(jb, '$.batch_id') IN ('BIGINT', 'UBIGINT')
                                 OR (json_type(jb, '$.batch_id') = 'VARCHAR'
                                     AND regexp_full_match(json_extract_string(jb, '$.batch_id'), '-?[0-9]+')))
                THEN TRY_CAST(json_extract_string(jb, '$.batch_id') AS BIGINT) END AS batch_id,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.dataset_version') END AS dataset_version,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.client_id') END AS client_id,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.job_id') END AS job_id,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.model_version') END AS model_version,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.mlflow_run_id') END AS mlflow_run_id,
           CASE WHEN is_obj THEN TRY_CAST(json_extract_string(jb, '$.primary_metric') AS DOUBLE) END AS primary_metric,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.model_path') END AS model_path,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.service') END AS service,
           CASE WHEN is_obj THEN json_extract_string(jb, '$.reason') END AS reason
    FROM p
),
r AS (
    SELECT *,
           CASE WHEN NOT is_obj THEN 'invalid_json'
                WHEN event_type IS NULL OR event_type NOT IN ('data_ingested', 'training_requested',
                     'training_completed', 'model_deployed', 'retraining_requested') THEN 'unknown_event_type'
                WHEN event_type = 'data_ingested' AND batch_id IS NULL THEN 'missing:batch_id'
                WHEN event_type = 'data_ingested' AND dataset_version IS NULL THEN 'missing:dataset_version'
                WHEN event_type IN ('training_completed', 'model_deployed') AND model_version IS NULL THEN 'missing:model_version'
                WHEN event_type = 'retraining_requested' AND reason IS NULL THEN 'missing:reason' END AS reject_reason,
           msg_id > min(msg_id) OVER (PARTITION BY queue, body) AS duplicate
    FROM f
)
SELECT msg_id, event_type, batch_id, dataset_version, client_id, job_id, model_version, mlflow_run_id,
       primary_metric, model_path, service, reason, reject_reason IS NULL AS accepted, reject_reason, duplicate
FROM r
