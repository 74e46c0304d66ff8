WITH measures(place, measure) AS (
    VALUES (1, 'age'), (2, 'salary'), (3, 'rating'), (4, 'bonus'),
           (5, 'projects_completed'), (6, 'satisfaction_score')
),
pairs AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, a.place AS place_a, b.place AS place_b
    FROM measures a JOIN measures b ON a.place < b.place
),
observations AS (
    SELECT measure_a, measure_b, numbers[place_a] AS a, numbers[place_b] AS b
    FROM pairs, (
        SELECT [age::DOUBLE, salary, rating::DOUBLE, bonus, projects_completed, satisfaction_score]
            AS numbers
        FROM clean)
    WHERE isfinite(a) AND isfinite(b)
),
ranked AS (
    SELECT *, (rank() OVER by_a + count(*) OVER by_a) / 2 AS rank_a,
           (rank() OVER by_b + count(*) OVER by_b) / 2 AS rank_b
    FROM observations
    WINDOW by_a AS (PARTITION BY measure_a, measure_b ORDER BY a),
           by_b AS (PARTITION BY measure_a, measure_b ORDER BY b)
)
SELECT measure_a, measure_b, count(a) AS pair_count,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS pearson,
       CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(rank_a, rank_b) END AS spearman
FROM pairs LEFT JOIN ranked USING (measure_a, measure_b)
GROUP BY measure_a, measure_b
