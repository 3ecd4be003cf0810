SELECT log_partition, log_offset, reason, field_name, payload FROM judged_messages WHERE reason IS NOT NULL
