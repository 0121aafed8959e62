SELECT batch_id, row_number() OVER (ORDER BY created_at DESC, batch_id DESC)::INT AS rank_no,
       * EXCLUDE (batch_id)
FROM ingestion_runs QUALIFY rank_no <= 8
