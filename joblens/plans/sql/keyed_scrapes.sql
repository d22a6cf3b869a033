SELECT *, regexp_replace(trim(link, :spaces), '/$', '') AS link_key
FROM board_batches
WHERE trim(link, :spaces) <> ''
