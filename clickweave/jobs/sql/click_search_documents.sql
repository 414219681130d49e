SELECT DISTINCT CAST(seq AS VARCHAR) AS doc_id, CAST(json_object("user", url) AS VARCHAR) AS source FROM click_events
