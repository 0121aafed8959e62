SELECT seq_no, model_version, leaf_id, prediction, fraud_probability, (prediction != is_fraud)::INT AS is_error
FROM scored_feed
