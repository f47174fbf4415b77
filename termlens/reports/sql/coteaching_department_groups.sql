WITH RECURSIVE pairs AS ${department_coteaching_pairs},
links AS (SELECT id_a AS here, id_b AS there FROM pairs UNION ALL SELECT id_b, id_a FROM pairs),
reach(id, other) AS (
    SELECT id, id FROM departments
    UNION
    SELECT id, there FROM reach JOIN links ON here = other
)
SELECT id, department_name, min(other) AS group_id, count(*) AS group_size
FROM departments JOIN reach USING (id)
GROUP BY ALL
