-- Token ids of the characters of each sentence that are tokens, and the number of others.
WITH v AS (SELECT token, min(token_id) AS id FROM speech_model GROUP BY token),
c AS (SELECT line_id, unnest(string_split(t, '')) AS token, generate_subscripts(string_split(t, ''), 1) AS pos
      FROM (SELECT line_id, lower(regexp_replace(sentence, '^\s+|\s+$', '', 'g')) AS t FROM spoken_lines) WHERE t <> ''),
m AS (SELECT line_id, list(id ORDER BY pos) FILTER (WHERE id IS NOT NULL) AS ids, count(*) - count(id) AS unknown
      FROM c LEFT JOIN v USING (token) GROUP BY line_id)
SELECT line_id, COALESCE(ids, CAST([] AS BIGINT[])) AS ids, CAST(COALESCE(unknown, 0) AS INT) AS unknown
FROM spoken_lines LEFT JOIN m USING (line_id) WHERE sentence IS NOT NULL
