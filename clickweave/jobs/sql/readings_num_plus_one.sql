SELECT seq, key_id, num + 1 AS num_plus_one FROM readings
