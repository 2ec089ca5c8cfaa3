-- Typed landing rows passing all eleven validity rules, copies kept.
SELECT * FROM clean
