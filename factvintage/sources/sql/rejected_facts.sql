SELECT * FROM @judged_facts WHERE reason IS NOT NULL
