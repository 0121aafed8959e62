-- Facts whose type is known.
SELECT f.*, t.type_name FROM fact_transactions f JOIN dim_transaction_type t USING (type_key)
