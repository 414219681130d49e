SELECT "user", url FROM click_events
