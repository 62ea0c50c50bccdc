"""Day table maintenance: validation, repair, upserts, compaction and erasure."""
