-- One fixed survivor per trip key among cleaned landing rows.
SELECT * FROM dedup
