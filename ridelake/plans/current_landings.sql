SELECT service, file_month, chunk, delivery_id, file_name, landings FROM current_landing
