WITH judged AS {{judged_rows}}
SELECT * EXCLUDE (target_table) FROM {{foreign_key_verdicts}}
