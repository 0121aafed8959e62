SELECT request_id, reason IS NULL AS is_accepted, reason FROM request_verdicts
