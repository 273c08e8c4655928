-- Stored scaled prices as whole kronor with '.' thousands separators and ' SEK'.
SELECT feature_id,
       replace(format('{:,}', CAST(trunc(price * (70000000.0 - 150000.0) + 150000.0) AS BIGINT)), ',', '.') || ' SEK'
         AS price_text
FROM stored_features
