SELECT type_name, period_of_day, count(tx_id) AS transactions,
       count(tx_id) / greatest(max(count(tx_id)) OVER (), 1) AS intensity
FROM unnest(['PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN']) types(type_name)
CROSS JOIN unnest(['Night', 'Morning', 'Afternoon', 'Evening']) periods(period_of_day)
LEFT JOIN star USING (type_name, period_of_day)
GROUP BY type_name, period_of_day
