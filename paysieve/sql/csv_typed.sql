-- The records of accepted files, converted to the declared types.
SELECT * REPLACE (
    CASE
        WHEN regexp_full_match(timestamp, '\d+') AND try_cast(timestamp AS BIGINT) <= 253402300799
            THEN make_timestamp(timestamp::BIGINT * 1000000)
        WHEN regexp_full_match(timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN try_cast(timestamp AS TIMESTAMP)
        WHEN regexp_full_match(
            timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)'
        ) THEN make_timestamp(epoch_us(try_cast(timestamp AS TIMESTAMPTZ)))
    END AS timestamp,
    $number(amount) AS amount,
    CASE WHEN regexp_full_match(login_frequency, '[+-]?\d+')
         THEN try_cast(login_frequency AS INTEGER) END AS login_frequency,
    $number(session_duration) AS session_duration,
    $number(risk_score) AS risk_score
)
FROM (SELECT * REPLACE ($with_seconds(timestamp) AS timestamp) FROM csv_text)
