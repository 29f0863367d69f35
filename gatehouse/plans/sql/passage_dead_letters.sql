SELECT message_id, published_at, id, reason, payload FROM delivered_message WHERE reason IS NOT NULL
