SELECT * FROM (VALUES
    ('Departments loaded:', (SELECT count(id) FROM departments)),
    ('User logs updated:', (SELECT count(depart_id) FROM ${keyed_logs}))
) audit(info, row_count)
