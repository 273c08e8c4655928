-- Passengers split 80/20 by the first 8 hex digits of md5('42:<passenger_id>').
SELECT passenger_id,
       CASE WHEN CAST(('0x' || substr(md5('42:' || CAST(passenger_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.2
            THEN 'test' ELSE 'train' END AS split
FROM passengers
