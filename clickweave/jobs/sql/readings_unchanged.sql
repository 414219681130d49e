SELECT seq, key_id, ts, num, value_list FROM readings
