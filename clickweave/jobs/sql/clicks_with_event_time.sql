SELECT seq, "user", url, ts, arrival_ms, epoch_ms(ts) AS et FROM click_events
