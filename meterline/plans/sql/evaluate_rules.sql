-- All sixteen rules over silver trips, per published period.
SELECT * FROM silver_rule_results
