SELECT *, count(*) AS copies FROM lake_retweets GROUP BY ALL
