-- uses: trailing_mistake
SELECT * EXCLUDE (n0), n0 / nullif(1 + (n0 - 1) / qty_solved, 0) / qty_solved AS fraction
FROM (
    SELECT *,
           CASE WHEN mistake IS NULL THEN NULL
                WHEN role = 'operator' THEN greatest(mistake, 10) / 100
                WHEN mistake > 16 THEN 0.20
                WHEN mistake > 11 THEN 0.16
                WHEN mistake > 6 THEN 0.11
                ELSE 0.06 END AS future_percent,
           pow(1.28 / 0.04, 2) * future_percent * (1 - future_percent) AS n0
    FROM trailing_mistake)
