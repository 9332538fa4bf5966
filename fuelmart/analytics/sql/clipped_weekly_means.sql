-- Weekly means after repeatedly dropping prices beyond three standard deviations.
WITH RECURSIVE passes AS (
    SELECT data_inicial, produto, list(preco_medio_revenda) AS kept, 0::BIGINT AS n_passes
    FROM staged_prices
    GROUP BY data_inicial, produto
    UNION ALL
    SELECT data_inicial, produto,
        [price FOR price IN kept IF abs(price - mean) <= 3 * spread + 1e-9] AS near, n_passes + 1
    FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS spread FROM passes)
    WHERE len(kept) > 1 AND len(near) < len(kept)
)
SELECT data_inicial, produto, max(len(kept)) AS n_rows, min(len(kept)) AS n_kept,
    max(n_passes) AS n_rounds, arg_min(list_avg(kept), n_passes) AS plain_mean,
    arg_max(list_avg(kept), n_passes) AS clipped_mean
FROM passes
GROUP BY data_inicial, produto
