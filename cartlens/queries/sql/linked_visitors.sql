-- Each browser id with everything that it can reach through shared accounts.
-- uses: user_first_seen
WITH RECURSIVE sign_ins AS (
    SELECT DISTINCT user_pseudo_id AS browser, user_id FROM season_events WHERE user_id <> ''
),
reachable (user_pseudo_id, browser) AS (
    SELECT user_pseudo_id, user_pseudo_id FROM user_first_seen
    UNION
    SELECT user_pseudo_id, other.browser
    FROM reachable
    JOIN sign_ins own USING (browser)
    JOIN sign_ins other USING (user_id)
)
SELECT
    own.user_pseudo_id, min(browser) AS group_id, count(*) AS group_size,
    min(member.first_seen_date) AS group_first_seen,
    group_first_seen < min(own.first_seen_date) AS seen_before
FROM reachable
JOIN user_first_seen own USING (user_pseudo_id)
JOIN user_first_seen member ON member.user_pseudo_id = reachable.browser
GROUP BY own.user_pseudo_id
