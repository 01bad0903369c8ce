-- uses: expand_cart_payloads
WITH RECURSIVE links AS (
    SELECT user_id, account_id
    FROM (
        SELECT DISTINCT user_id, account_id FROM expand_cart_payloads JOIN hits USING (hit_id)
        WHERE account_id IS NOT NULL
    )
    QUALIFY count(*) OVER (PARTITION BY user_id) <= 20
        AND count(*) OVER (PARTITION BY account_id) <= 20
), related(user_id, other_id) AS (
    SELECT DISTINCT user_id, user_id FROM hits
    UNION
    SELECT related.user_id, theirs.user_id
    FROM related
    JOIN links mine ON mine.user_id = other_id
    JOIN links theirs ON theirs.account_id = mine.account_id
)
SELECT user_id, min(other_id) AS person_id, count(*) AS visitors FROM related GROUP BY user_id
