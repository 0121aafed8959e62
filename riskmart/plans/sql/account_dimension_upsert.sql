SELECT * FROM feed_accounts
