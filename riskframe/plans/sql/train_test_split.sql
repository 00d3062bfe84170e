SELECT app_id,
       CASE WHEN ('0x' || substr(md5('split66:' || CAST(app_id AS VARCHAR)), 1, 8))::UBIGINT % 100 < 30
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT app_id FROM credit_applications)
