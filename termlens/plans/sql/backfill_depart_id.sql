SELECT *, depart IS NOT NULL AND depart_id IS NULL AS bad_depart FROM ${department_id_rows}
