-- The stored or new account behind each name of the valid feed.
WITH mentions AS (
    SELECT name_orig AS account_id, seq_no, 0 AS role, step FROM valid_feed
    UNION ALL SELECT name_dest, seq_no, 1, step FROM valid_feed
), firsts AS (
    SELECT *, coalesce(nullif(account_id[1], ''), 'U') AS prefix FROM mentions
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq_no, role) = 1
)
SELECT account_id, false AS is_new, acc_key, account_type, name_prefix, first_seen_step, risk_tier
FROM dim_account SEMI JOIN firsts USING (account_id)
UNION ALL
SELECT account_id, true,
       (SELECT coalesce(max(acc_key), 0) FROM dim_account) + row_number() OVER (ORDER BY seq_no, role),
       CASE prefix WHEN 'C' THEN 'CUSTOMER' WHEN 'M' THEN 'MERCHANT' ELSE 'UNKNOWN' END, prefix, step, 'LOW'
FROM firsts ANTI JOIN dim_account USING (account_id)
