SELECT reader_name, partition_id, next_offset
FROM reader_commits
QUALIFY row_number() OVER (
    PARTITION BY reader_name, partition_id ORDER BY committed_at DESC, next_offset DESC) = 1
