-- Revenue by weekday for each trend view.
-- uses: selected_days
WITH weekdays AS (
    SELECT
        view_id, unnest(range(7))::INT AS weekday_index,
        unnest(['Mon', 'Tue', 'Wed', 'Thu', 'Fri', 'Sat', 'Sun']) AS weekday_name
    FROM trend_views
),
means AS (
    SELECT
        w.*, count(date) AS day_count, coalesce(sum(revenue), 0) AS revenue_sum,
        avg(coalesce(revenue, 0)) AS revenue_mean
    FROM weekdays w
    LEFT JOIN selected_days d ON d.view_id = w.view_id AND strftime(d.date, '%a') = w.weekday_name
    GROUP BY ALL
)
SELECT *, revenue_mean / greatest(1, max(revenue_mean) OVER (PARTITION BY view_id)) AS relative_mean
FROM means
