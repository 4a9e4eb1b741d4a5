SELECT * FROM topic_messages WHERE topic = 'vehicle_topic'
