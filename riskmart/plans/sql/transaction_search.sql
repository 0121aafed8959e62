SELECT search_term, tx_id, type_name, step_number, amount, is_fraud_pred
FROM typed_facts, unnest(['777', 'Cash In']) terms(search_term)
WHERE contains(lower(tx_id || ' ' || type_name || ' ' || replace(type_name, '_', ' ')), lower(search_term))
