WITH matches AS (
    SELECT m.rule_id, m.city, s.row_count,
        first_value(m.rule_id) OVER w AS winner, first_value(m.city) OVER w AS winning_city
    FROM (${city_rule_matches}) m
    JOIN (${city_spelling_counts}) s USING (spelling)
    WINDOW w AS (PARTITION BY spelling ORDER BY m.rule_id)
)
SELECT r.rule_id, r.pattern, r.city,
    coalesce(sum(row_count), 0)::BIGINT AS matched_rows,
    coalesce(sum(row_count) FILTER (winner = r.rule_id), 0)::BIGINT AS won_rows,
    coalesce(sum(row_count) FILTER (lower(winning_city) <> lower(r.city)), 0)::BIGINT AS overruled_rows
FROM city_rules r
LEFT JOIN matches m ON m.rule_id = r.rule_id
GROUP BY r.rule_id, r.pattern, r.city
