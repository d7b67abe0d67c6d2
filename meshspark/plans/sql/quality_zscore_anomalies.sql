-- Sales rows whose amount lies more than three sample deviations from the mean.
WITH s AS (
  SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
         product_id, amount, customer_id
  FROM purchases),
st AS (SELECT avg(amount) AS m, stddev_samp(amount) AS sd FROM s WHERE isfinite(amount)),
z AS (SELECT s.*, CASE WHEN st.sd IS NOT NULL AND st.sd <> 0 AND isfinite(s.amount)
                       THEN round((s.amount - st.m) / st.sd, 6) END AS amount_zscore
      FROM s, st)
SELECT * FROM z WHERE abs(amount_zscore) > 3
