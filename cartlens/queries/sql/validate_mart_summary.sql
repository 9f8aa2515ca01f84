-- Size, span and totals of the daily mart.
-- uses: daily_kpi_mart
SELECT
    count(*) AS row_count, min(date) AS min_date, max(date) AS max_date,
    sum(sessions)::BIGINT AS sum_daily_sessions, sum(users)::BIGINT AS sum_daily_users_warning,
    sum(orders)::BIGINT AS orders, sum(revenue) AS revenue
FROM daily_kpi_mart
