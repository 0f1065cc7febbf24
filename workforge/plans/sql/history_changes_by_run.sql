SELECT l.delivery_id,
    CAST((SELECT count(*) FROM history_versions v WHERE v.opened_seq = l.load_seq) AS BIGINT) AS opened,
    CAST((SELECT count(*) FROM history_versions v WHERE v.closed_seq = l.load_seq AND v.closed_by = 'update') AS BIGINT) AS closed_by_update,
    CAST((SELECT count(*) FROM history_versions v WHERE v.closed_seq = l.load_seq AND v.closed_by = 'delete') AS BIGINT) AS closed_by_delete
FROM loaded l
