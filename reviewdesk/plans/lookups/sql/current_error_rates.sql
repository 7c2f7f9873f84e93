-- uses: sample_fraction
SELECT assignee, day, role, mistake, future_percent
FROM sample_fraction
QUALIFY day = max(day) OVER (PARTITION BY assignee, role)
