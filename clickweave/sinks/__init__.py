"""Writers for relational, search and key-value stores and for grouped delivery.

Each writer runs on the executors, one connection per task, and takes its
connection settings or client factory from the caller. Delivery is at least
once; payloads carry ids or keys so that a retried write lands on the same row,
document or hash.
"""
