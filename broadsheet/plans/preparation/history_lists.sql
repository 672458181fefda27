-- Every history record with its six lists typed and still aligned by position.
WITH texts AS (
    SELECT record_id, field, replace(text, '''', '"') AS text
    FROM reading_histories
    UNPIVOT (text FOR field IN (
        history, timestamp_history, number_of_clicks_history, time_on_page_history,
        scroll_percentage_history, page_visits_count_history))
), arrays AS (
    SELECT record_id, field,
           CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\[')
                THEN json_extract(text, '$[*]') END AS items
    FROM texts
), kinds AS (
    SELECT record_id, field,
           [item ->> '$' FOR item IN items] AS words,
           [CASE WHEN coalesce(json_type(item), 'NULL') = 'NULL' THEN 'null'
                 WHEN json_type(item) IN ('BIGINT', 'UBIGINT') THEN 'whole'
                 WHEN json_type(item) = 'DOUBLE' THEN 'fraction'
                 WHEN try_cast(item ->> '$' AS TIMESTAMP) IS NOT NULL THEN 'time'
                 WHEN json_type(item) = 'VARCHAR' THEN 'text'
                 ELSE 'other' END FOR item IN items] AS kinds
    FROM arrays
), typed AS (
    SELECT record_id,
           any_value(words) FILTER (field = 'history'
               AND list_has_all(['null', 'time', 'text'], kinds)) AS json_pages,
           any_value(words) FILTER (field = 'timestamp_history'
               AND list_has_all(['null', 'whole', 'time'], kinds)) AS times,
           any_value(words) FILTER (field = 'number_of_clicks_history'
               AND list_has_all(['null', 'whole'], kinds))::INT[] AS clicks,
           any_value(words) FILTER (field = 'time_on_page_history'
               AND list_has_all(['null', 'whole', 'fraction'], kinds))::DOUBLE[] AS time_on_page,
           any_value(words) FILTER (field = 'scroll_percentage_history'
               AND list_has_all(['null', 'whole', 'fraction'], kinds))::DOUBLE[] AS scrolled,
           any_value(words) FILTER (field = 'page_visits_count_history'
               AND list_has_all(['null', 'whole'], kinds))::INT[] AS page_visits
    FROM kinds
    GROUP BY record_id
)
SELECT record_id, file_no, nullif(user_id, '') AS user_id, user_type, history_size,
       nullif(history, '') AS raw_history, json_pages,
       string_split(regexp_replace(raw_history, '[\[\]\s\v]', '', 'g'), ',') AS split_pages,
       coalesce(bool_or(len(json_pages) > 0) OVER (), false) AS json_export,
       CASE WHEN json_export THEN json_pages ELSE split_pages END AS pages,
       [CASE WHEN regexp_full_match(word, '-?\d+') THEN make_timestamp(word::BIGINT * 1000000)
             WHEN regexp_matches(word, ':\d\d[+-]\d') THEN make_timestamp(epoch_us(word::TIMESTAMPTZ))
             ELSE word::TIMESTAMP END FOR word IN times] AS raw_times,
       clicks, time_on_page, scrolled AS scroll_percentage, page_visits
FROM reading_histories
LEFT JOIN typed USING (record_id)
