SELECT l.key, l.seq AS left_seq, l.ts AS left_ts, r.seq AS right_seq, r.ts AS right_ts
FROM stream_marks l JOIN stream_marks r ON l.key = r.key
WHERE l.tag = 'stream-1' AND r.tag = 'stream-2' AND abs(l.ts - r.ts) <= 60000
