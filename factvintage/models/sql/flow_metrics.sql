SELECT metric FROM concept_map WHERE unit = 'USD' AND balance_type = 'duration'
