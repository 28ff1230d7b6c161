WITH t AS (SELECT unnest(regexp_split_to_array(text, '\s+')) AS word FROM text_lines),
c AS (SELECT word, count(*) AS n FROM t WHERE length(word) > 0 GROUP BY word HAVING count(*) >= 5)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS n
FROM c ORDER BY n DESC, word LIMIT 400
