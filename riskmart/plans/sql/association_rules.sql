SELECT rule_id, antecedents, consequents, support, confidence, lift FROM confident_rules WHERE scope = 'mining'
