SELECT topic, partition_id, msg_offset, line FROM message_lines WHERE contains(line, 'city')
