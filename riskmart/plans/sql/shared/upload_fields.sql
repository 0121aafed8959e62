-- The data lines of accepted uploads, with a map from header names to their fields.
WITH lines AS (
    SELECT *, regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)*') AS is_quoted_well,
           list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
               lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields,
           row_number() OVER (PARTITION BY file_name ORDER BY line_id) AS place
    FROM upload_lines WHERE NOT regexp_full_match(line_text, ' *')
), known AS (
    SELECT ['step', 'type', 'amount', 'oldbalanceOrg', 'newbalanceOrig', 'oldbalanceDest', 'newbalanceDest',
            'nameOrig', 'nameDest', 'isFraud'] AS names
), cells AS (
    SELECT l.line_id, l.file_name, l.line_text, name, list_position(names, name) AS rank,
           NOT l.is_quoted_well OR len(l.fields) > len(h.fields) AS is_malformed,
           CASE WHEN list_contains(h.fields, name) THEN l.fields[list_position(h.fields, name)]
                WHEN name = 'nameOrig' THEN 'C_MANUAL' WHEN name = 'nameDest' THEN 'M_MANUAL' END AS text,
           if(regexp_full_match(text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
              try_cast(trim(text) AS DOUBLE), NULL) AS number,
           CASE WHEN name = 'step' THEN number BETWEEN 1 AND 100000 AND number = floor(number)
                WHEN name = 'type' THEN text IN ('PAYMENT', 'TRANSFER', 'CASH_OUT', 'DEBIT', 'CASH_IN')
                WHEN name LIKE 'name%' THEN text IS NOT NULL
                WHEN name = 'isFraud' THEN text IS NULL OR number IN (0, 1)
                ELSE isfinite(number) AND number >= 0 END AS is_sound
    FROM lines l JOIN lines h ON h.file_name = l.file_name AND h.place = 1 AND l.place > 1,
         known, unnest(names) wanted(name)
    WHERE h.is_quoted_well AND list_has_all(h.fields, names[:7])
)
SELECT line_id, file_name, line_text,
       map(list(name), list(text)) AS texts, map(list(name), list(number)) AS numbers,
       if(is_malformed, 'malformed', string_agg(name, ',' ORDER BY rank) FILTER (is_sound IS NOT TRUE)) AS reasons
FROM cells GROUP BY line_id, file_name, line_text, is_malformed
