-- Products whose price lies more than three sample deviations from the mean.
WITH st AS (SELECT avg(price) AS m, stddev_samp(price) AS sd FROM products WHERE isfinite(price)),
z AS (SELECT p.product_id, p.name, p.category, p.price,
             CASE WHEN st.sd IS NOT NULL AND st.sd <> 0 AND isfinite(p.price)
                  THEN round((p.price - st.m) / st.sd, 6) END AS price_zscore
      FROM products p, st)
SELECT * FROM z WHERE abs(price_zscore) > 3
