-- Transcripts written to CSV twice (overwrite, then append) and read back; empty text reads back as null.
WITH t AS (SELECT transcript_id, round_id, clip_id, NULLIF(system, '') AS system, NULLIF(reference, '') AS reference,
                  NULLIF(hypothesis, '') AS hypothesis, created_at FROM transcripts)
SELECT * FROM t UNION ALL SELECT * FROM t
