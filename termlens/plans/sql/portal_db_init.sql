SELECT * FROM (VALUES
    ('Departments loaded:', (SELECT count(id) FROM ${latest_department_edition})),
    ('User logs updated:', (SELECT count(depart_id) FROM ${first_start_logs}))
) audit(info, row_count)
