SELECT msg_offset, malformed, price, currency, updated_at FROM decoded_messages
