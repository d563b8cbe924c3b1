-- The archive under the declared schema.
SELECT * REPLACE (
    CASE WHEN timestamp BETWEEN -62135596800 AND 253402300799
         THEN make_timestamp(timestamp * 1000000) END AS timestamp,
    session_duration::DOUBLE AS session_duration,
    $number(risk_score) AS risk_score
)
FROM txn_archive
