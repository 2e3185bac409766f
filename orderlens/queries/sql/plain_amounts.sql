-- The rows of "candidates", with the plain amount that the text in "candidate" is, if any.
SELECT *,
    CASE WHEN regexp_full_match(trim(candidate, ' '), '[+-]?(\d+\.?\d*|\.\d+)')
        THEN try_cast(regexp_replace(trim(candidate, ' '), '(\.\d{3})\d+', '\1') AS DECIMAL(10, 2))
    END AS rounded,
    if(abs(rounded) < 100000000, rounded, NULL) AS amount
FROM candidates
