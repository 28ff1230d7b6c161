WITH h AS (
    SELECT line_id, ('0x' || substr(md5('7:' || CAST(line_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 AS u
    FROM text_lines
)
SELECT line_id, CAST(floor(16 * u) AS INTEGER) AS shard,
       CAST(row_number() OVER (PARTITION BY floor(16 * u) ORDER BY u, line_id) - 1 AS BIGINT) AS position
FROM h
