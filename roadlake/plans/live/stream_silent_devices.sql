SELECT sender, broker_time AS last_heard,
    lead(broker_time) OVER (PARTITION BY sender ORDER BY broker_time) AS heard_again
FROM topic_messages
WHERE sender IS NOT NULL
QUALIFY epoch_us(coalesce(heard_again, (SELECT max(broker_time) FROM topic_messages))) - epoch_us(last_heard) > 300e6
