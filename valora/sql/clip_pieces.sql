-- The first 10 seconds of each clip as two 5-second pieces; empty pieces left out.
WITH p AS (
  SELECT clip_id, piece, audio.sampling_rate AS sampling_rate,
         list_slice(audio.array, piece * 5 * audio.sampling_rate + 1, (piece + 1) * 5 * audio.sampling_rate) AS samples
  FROM speech_clips, (VALUES (0), (1)) AS t(piece))
SELECT clip_id, CAST(piece AS INT) AS piece, sampling_rate, CAST(len(samples) AS INT) AS n_samples, samples
FROM p WHERE len(samples) > 0
