-- All sixteen rules over uncleaned typed landing rows, per expected file period.
SELECT * FROM landing_rule_results
