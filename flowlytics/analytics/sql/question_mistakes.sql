WITH visits AS (
    SELECT *, lead(node, 2) OVER (PARTITION BY id ORDER BY position) AS two_later
    FROM {{latest_visits}}
), questions AS (
    SELECT id, flow_uuid, node, count(*) FILTER (node = two_later) AS mistakes
    FROM visits SEMI JOIN {{latest_answer_entries}} USING (id, node) GROUP BY ALL
)
SELECT flow_uuid, node, count(*) AS answered, count(*) FILTER (mistakes > 0) AS with_mistakes,
       sum(mistakes)::BIGINT AS total_mistakes, max(mistakes)::INTEGER AS max_mistakes,
       avg(mistakes) AS mean_mistakes,
       row_number() OVER (PARTITION BY flow_uuid ORDER BY sum(mistakes) DESC, node)::INTEGER
           AS difficulty_rank
FROM questions GROUP BY flow_uuid, node
