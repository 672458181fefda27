-- The saved network applied by brute force to each calling user and each catalogue article.
-- It is what the pruned search must agree with, and is meant for small tables only.
WITH layers AS (
    SELECT layer_name, weights::DOUBLE[] AS gain, bias::DOUBLE[] AS shift,
           [{'w': [weights[i * n_out + j]::DOUBLE FOR i IN range(n_in)], 'b': bias[j]::DOUBLE}
            FOR j IN range(1, n_out + 1)] AS units
    FROM saved_layers
), net AS (
    SELECT any_value(units) FILTER (layer_name = 'dense_1') AS dense_1,
           any_value(gain) FILTER (layer_name = 'norm_1') AS gain_1,
           any_value(shift) FILTER (layer_name = 'norm_1') AS shift_1,
           any_value(units) FILTER (layer_name = 'dense_2') AS dense_2,
           any_value(gain) FILTER (layer_name = 'norm_2') AS gain_2,
           any_value(shift) FILTER (layer_name = 'norm_2') AS shift_2,
           any_value(units[1]) FILTER (layer_name = 'dense_3') AS dense_3
    FROM layers
), callers AS (
    SELECT user_id FROM check_requests SEMI JOIN user_index USING (user_id)
    UNION
    SELECT user_id FROM rerank_requests WHERE user_id <> ''
), user_sums AS MATERIALIZED (
    SELECT user_id,
           [coalesce(list_dot_product(embedding::DOUBLE[], u.w[1:16]), 0) FOR u IN dense_1] AS a
    FROM callers LEFT JOIN saved_user_vectors USING (user_id), net
), article_sums AS MATERIALIZED (
    SELECT page,
           [coalesce(list_dot_product(embedding::DOUBLE[], u.w[17:32]), 0)
            + list_dot_product(content, u.w[33:]) + u.b FOR u IN dense_1] AS b
    FROM content_vectors LEFT JOIN saved_article_vectors USING (page), net
), hidden_1 AS MATERIALIZED (
    SELECT user_id, page, [greatest(a[j] + b[j], 0) FOR j IN range(1, 33)] AS h,
           list_avg(h) AS mean, sqrt(list_var_pop(h) + 0.001) AS spread
    FROM user_sums, article_sums
), normed_1 AS MATERIALIZED (
    SELECT user_id, page,
           [(h[j] - mean) / spread * gain_1[j] + shift_1[j] FOR j IN range(1, 33)] AS x
    FROM hidden_1, net
), hidden_2 AS MATERIALIZED (
    SELECT user_id, page, [greatest(list_dot_product(x, u.w) + u.b, 0) FOR u IN dense_2] AS h,
           list_avg(h) AS mean, sqrt(list_var_pop(h) + 0.001) AS spread
    FROM normed_1, net
)
SELECT user_id, page,
       1 / (1 + exp(-dense_3.b - list_dot_product(
           [(h[j] - mean) / spread * gain_2[j] + shift_2[j] FOR j IN range(1, 17)], dense_3.w)))
           AS model_score
FROM hidden_2, net
