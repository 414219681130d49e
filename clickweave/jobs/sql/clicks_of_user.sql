SELECT seq, "user", url FROM click_events WHERE "user" = 'velmaro'
