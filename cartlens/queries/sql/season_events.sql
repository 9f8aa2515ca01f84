-- Every event of the season, with its flat columns beside the nested ones.
-- uses: season, event_log
SELECT
    *,
    try_strptime(event_date, '%Y%m%d')::DATE AS event_dt,
    date_trunc('month', event_dt)::DATE AS month,
    device.category AS device_category,
    coalesce(traffic_source.source, '(not set)') AS source,
    coalesce(traffic_source.medium, '(not set)') AS medium,
    source || ' / ' || medium AS source_medium,
    coalesce(
        -- The mediums that decide a channel by themselves.
        MAP {
            'organic': 'Organic Search',
            'cpc': 'Paid Search', 'ppc': 'Paid Search', 'paidsearch': 'Paid Search',
            'email': 'Email', 'referral': 'Referral', 'affiliate': 'Affiliate'
        }[medium],
        if(source = '(direct)' OR medium = '(none)', 'Direct', 'Other')
    ) AS channel_group,
    ecommerce.transaction_id AS transaction_id,
    ecommerce.purchase_revenue AS purchase_revenue,
    user_pseudo_id || '-'
        || list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS session_id,
    event_name IS NOT DISTINCT FROM 'purchase' AS is_purchase,
    if(is_purchase, purchase_revenue, 0) AS amount
FROM event_log
WHERE regexp_full_match(event_date, '[0-9]{8}')
    AND event_dt BETWEEN (SELECT first_day FROM season) AND (SELECT last_day FROM season)
