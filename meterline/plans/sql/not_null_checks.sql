-- The eight not-NULL rules over uncleaned typed landing rows, per expected file period.
SELECT * FROM landing_rule_results WHERE rule_name LIKE '%\_not\_null' ESCAPE '\'
