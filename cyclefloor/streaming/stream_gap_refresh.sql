SELECT * FROM (${refresh_all_outputs})
