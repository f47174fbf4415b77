-- The log rows of listed departments.
SELECT * FROM ${keyed_logs} JOIN departments ON depart_id = id
