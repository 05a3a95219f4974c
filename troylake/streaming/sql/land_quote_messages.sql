SELECT msg_offset, received_at, if(malformed, 'rejected', 'raw') AS destination, document FROM decoded_messages
