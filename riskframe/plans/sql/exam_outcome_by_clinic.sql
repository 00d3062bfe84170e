SELECT clinic_code, count(*)::BIGINT AS n,
       sum(CASE WHEN outcome = 1 THEN 1 ELSE 0 END)::BIGINT AS n_lived,
       sum(CASE WHEN outcome = 2 THEN 1 ELSE 0 END)::BIGINT AS n_died,
       sum(CASE WHEN outcome = 3 THEN 1 ELSE 0 END)::BIGINT AS n_euthanised
FROM (SELECT DISTINCT * FROM vet_exams)
GROUP BY clinic_code
