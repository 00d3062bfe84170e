SELECT DISTINCT app_id,
       CASE WHEN age IS NULL THEN NULL
            ELSE CAST((age > 30) AS INT) + CAST((age > 40) AS INT) + CAST((age > 50) AS INT)
               + CAST((age > 60) AS INT) + CAST((age > 70) AS INT) END AS bucket
FROM credit_applications
