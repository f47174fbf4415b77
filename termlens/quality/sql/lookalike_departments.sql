SELECT id, department_name, min(id) OVER alike AS first_id,
       (SELECT count(*) FROM ${keyed_logs} WHERE depart_id = id) AS log_rows
FROM (
    SELECT *, regexp_replace(nfc_normalize(department_name), '\p{Cf}', '', 'g') AS visible
    FROM departments
)
WINDOW alike AS (
    PARTITION BY regexp_extract_all(
        translate(upper(visible), 'АВСЕЁНКМОРТХУ', 'ABCEËHKMOPTXY'), '[^\pZ\x09-\x0D\x{85}]+'))
QUALIFY count(*) OVER alike > 1
