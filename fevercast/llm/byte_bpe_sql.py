"""DuckDB queries that :mod:`fevercast.llm.byte_bpe` runs within each partition.

Each token row has a ``word``, the byte offsets ``start`` and ``stop``, an ``id``, and a ``next_id`` (-1 at the end of a
word). Offsets are global across words. ``byte_rows`` holds one token per byte, and ``merges`` maps a pair of ids to
``merged``, which is both the merge rank and the resulting token id. Merging a pair drops the left row, extends the
right row to span both, and updates ``next_id`` on the preceding row.
"""

# Pack rank, start and left token length into one integer, so that min() selects the leftmost lowest-rank pair.
MERGE_LEFTMOST_PAIR = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, settled) AS (
    SELECT word, start, start + 1, id, next_id, false FROM byte_rows
    UNION ALL (
        WITH lowest AS (
            SELECT word, min((merged::BIGINT << 41) + (start::BIGINT << 10) + (stop - start)) AS pair
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT settled
            GROUP BY word
        ), chosen AS (
            SELECT
                word,
                (pair >> 41)::INTEGER AS merged,
                ((pair >> 10) & 2147483647)::INTEGER AS left_start,
                left_start + (pair & 1023)::INTEGER AS right_start
            FROM lowest
        )
        SELECT
            word,
            if(start = right_start, left_start, start),
            stop,
            if(start = right_start, merged, id),
            if(stop = left_start, merged, next_id),
            merged IS NULL
        FROM tokens LEFT JOIN chosen USING (word)
        WHERE NOT settled AND start IS DISTINCT FROM left_start
    )
)
SELECT start, id FROM tokens WHERE settled
"""

# If every token ranks after both of its parts, the query above would go on to merge the same pair's other occurrences
# from left to right. This query merges them all in one iteration, taking every other occurrence where they overlap.
MERGE_ALL_PAIR_OCCURRENCES = """
WITH RECURSIVE tokens(word, start, stop, id, next_id, settled) AS (
    SELECT word, start, start + 1, id, next_id, false FROM byte_rows
    UNION ALL (
        WITH lowest AS (
            SELECT word, min(merged) AS merged
            FROM tokens JOIN merges USING (id, next_id)
            WHERE NOT settled
            GROUP BY word
        ), occurrences AS (
            SELECT
                word, start, stop, merged,
                start - (stop - start) * row_number() OVER (PARTITION BY word ORDER BY start) AS overlapping_run
            FROM tokens JOIN (FROM lowest JOIN merges USING (merged)) USING (word, id, next_id)
        ), chosen AS (
            SELECT word, start, stop, merged FROM occurrences
            QUALIFY row_number() OVER (PARTITION BY word, overlapping_run ORDER BY start) % 2 = 1
        )
        SELECT
            token.word,
            coalesce(own.start, token.start),
            token.stop,
            coalesce(own.merged, token.id),
            coalesce(neighbour.merged, token.next_id),
            lowest.merged IS NULL
        FROM tokens AS token
        ANTI JOIN chosen ON chosen.start = token.start
        LEFT JOIN chosen AS own ON own.stop = token.start
        LEFT JOIN chosen AS neighbour ON neighbour.start = token.stop AND neighbour.word = token.word
        LEFT JOIN lowest ON lowest.word = token.word
        WHERE NOT settled
    )
)
SELECT start, id FROM tokens WHERE settled
"""

# Pieces may not be valid UTF-8, so they are concatenated as hex strings.
CONCAT_PIECES_IN_ORDER = """
SELECT row_no, unhex(string_agg(digits, '' ORDER BY position)) AS decoded
FROM id_rows JOIN pieces USING (id)
GROUP BY row_no
"""
