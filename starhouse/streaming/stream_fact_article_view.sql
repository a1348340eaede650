SELECT * FROM read_fact
