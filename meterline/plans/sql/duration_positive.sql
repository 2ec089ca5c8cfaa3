-- The duration_positive rule over uncleaned typed landing rows, per expected file period.
SELECT * FROM landing_rule_results WHERE rule_name = 'duration_positive'
