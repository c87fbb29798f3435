-- uses: response_reach, response_edges
WITH shapes AS (
    SELECT response_id, count(*) AS v, count(DISTINCT component) AS parts, max(eccentricity) AS span
    FROM response_reach GROUP BY ALL
), sizes AS (
    SELECT response_id, count(*) AS e, avg(score) AS mean_score FROM response_edges GROUP BY ALL
)
SELECT response_id, coalesce(v, 0) AS nodes, coalesce(e, 0) AS edges, 2 * e / v AS avg_degree,
       if(v > 1, 2 * e / (v * (v - 1)), 0) AS density, coalesce(parts, 0) AS components,
       if(parts = 1, span, NULL) AS diameter, mean_score
FROM (SELECT DISTINCT response_id FROM interaction_responses)
LEFT JOIN shapes USING (response_id) LEFT JOIN sizes USING (response_id)
