WITH judged AS (
    SELECT *, CASE WHEN is_overlong THEN 'overlong'
                   WHEN score_text IS NULL THEN 'missing'
                   WHEN try_cast(trunc(score) AS BIGINT) IS NULL THEN 'not_a_number' END AS problem
    FROM export_scores
)
SELECT file_id, record_no, score_text, CASE WHEN problem IS NULL THEN trunc(score)::BIGINT END AS review_score, problem
FROM judged
