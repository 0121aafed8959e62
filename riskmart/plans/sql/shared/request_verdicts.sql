-- Each request with the first reason to refuse it.
WITH known AS (SELECT ['PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN'] AS types)
SELECT r.*, CASE
    WHEN coalesce(op_name, '') NOT IN ('ROLLUP', 'DRILLDOWN', 'SLICE', 'DICE') THEN 'operation'
    WHEN coalesce(granularity, '') NOT IN ('HOUR', 'DAY', 'WEEK', 'MONTH') THEN 'granularity'
    WHEN NOT list_contains(types, type_filter)
      OR len(list_filter(type_filters, lambda t: t IS NULL OR NOT list_contains(types, t))) > 0 THEN 'type'
    WHEN step_range_start < 0 THEN 'start'
    WHEN step_range_end < 1 THEN 'end'
    WHEN step_range_end < step_range_start AND op_name != 'DRILLDOWN' THEN 'range'
    WHEN op_name = 'DRILLDOWN' AND granularity = 'HOUR' THEN 'depth'
    WHEN op_name = 'DICE' AND len(type_filters) = 0 THEN 'empty_dice' END AS reason
FROM olap_requests r, known
