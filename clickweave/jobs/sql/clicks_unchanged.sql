SELECT seq, "user", url, ts, arrival_ms FROM click_events
