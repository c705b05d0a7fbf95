SELECT * FROM (${publish_gap_table}) WHERE COLUMNS(*) IS NOT NULL
