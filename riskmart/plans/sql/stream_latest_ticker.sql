SELECT seq_no, row_number() OVER (ORDER BY seq_no DESC)::INT AS rank_no, step, tx_type, amount, name_orig,
       name_dest, prediction, fraud_probability, is_fraud
FROM scored_feed QUALIFY rank_no <= 50
