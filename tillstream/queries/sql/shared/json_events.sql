SELECT * FROM {{decoded_messages}} WHERE decodable
