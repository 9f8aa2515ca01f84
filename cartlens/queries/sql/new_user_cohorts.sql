-- The activity of each week's new users by week.
-- uses: user_first_seen
WITH members AS (
    SELECT
        user_pseudo_id, date_trunc('week', first_seen_date)::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM user_first_seen
)
SELECT
    cohort_week, ((event_dt - cohort_week) // 7)::INT AS week_offset, cohort_users,
    count(DISTINCT user_pseudo_id) AS active_users,
    count(DISTINCT user_pseudo_id) FILTER (is_purchase) AS purchasers,
    coalesce(sum(amount), 0) AS revenue,
    active_users / cohort_users AS return_rate
FROM season_events
JOIN members USING (user_pseudo_id)
GROUP BY 1, 2, 3
