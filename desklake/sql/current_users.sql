-- The last arrival of each user.
SELECT * FROM user_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
