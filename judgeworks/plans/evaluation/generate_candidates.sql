WITH draws AS (
    SELECT *, ('0x' || left(md5(full_message || ':' || model), 8))::BIGINT % 40 AS fault
    FROM (SELECT *, unnest(['ft', 'base']) AS model FROM {{prepare_records}})
)
SELECT record_id, model, fault <> 0 AS success,
    CASE WHEN fault < 5 THEN [NULL, NULL, 'not json', '{} x', '[]'][fault + 1]
        ELSE '{"answer":"' || model || ':' || md5(full_message) || '"}'
    END AS content,
    CASE WHEN fault = 0 THEN 'model unavailable' END AS error
FROM draws
