SELECT array_to_string(i.itemset, ',') AS itemset, len(i.itemset)::INT AS item_count,
       i.row_count::BIGINT AS row_count, i.row_count / all_rows AS support
FROM itemset_counts i WHERE scope = 'mining' AND 100 * i.row_count >= all_rows
