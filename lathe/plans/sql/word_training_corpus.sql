WITH t AS (SELECT line_id, list_filter(regexp_split_to_array(text, '\s+'), lambda w: length(w) > 0) AS w FROM text_lines),
o AS (SELECT line_id, unnest(w) AS word, unnest(range(1, len(w) + 1)) AS nth FROM t),
c AS (SELECT word, count(*) AS n FROM o GROUP BY word HAVING count(*) >= 5),
f AS (SELECT word, n / (SELECT sum(n) FROM c) AS f FROM c),
k AS (
    SELECT line_id, nth, word, row_number() OVER (PARTITION BY line_id ORDER BY nth) - 1 AS place
    FROM o JOIN f USING (word)
    WHERE ('0x' || substr(md5('17:' || line_id || ':' || nth), 1, 8))::BIGINT / 4294967296.0 < sqrt(0.0001 / f) + 0.0001 / f
)
SELECT line_id, CAST(place // 1000 AS INTEGER) AS sequence_no, CAST(count(*) AS INTEGER) AS n_words, list(word ORDER BY nth) AS words
FROM k GROUP BY line_id, place // 1000
