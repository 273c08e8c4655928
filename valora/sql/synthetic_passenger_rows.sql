-- 1000 synthetic passenger rows of independent uniform integers drawn from md5('42:<column>:<row_id>').
SELECT range AS row_id,
       CAST(0 + floor((CAST(('0x' || substr(md5('42:survived:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 2) AS INT) AS survived,
       CAST(1 + floor((CAST(('0x' || substr(md5('42:pclass:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 3) AS INT) AS pclass,
       CAST(0 + floor((CAST(('0x' || substr(md5('42:sex:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 2) AS INT) AS sex,
       CAST(0 + floor((CAST(('0x' || substr(md5('42:age:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 101) AS INT) AS age,
       CAST(0 + floor((CAST(('0x' || substr(md5('42:sibsp:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 11) AS INT) AS sibsp,
       CAST(0 + floor((CAST(('0x' || substr(md5('42:parch:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 11) AS INT) AS parch,
       CAST(CAST(0 + floor((CAST(('0x' || substr(md5('42:fare:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 1001) AS INT) AS DOUBLE) AS fare,
       CAST(0 + floor((CAST(('0x' || substr(md5('42:embarked:' || CAST(range AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0) * 3) AS INT) AS embarked
FROM range(1000)
