-- Total amount per conformed sale date; NULL dates form one group.
SELECT date, sum(amount) AS daily_sales
FROM (SELECT CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS date,
             amount
      FROM purchases)
GROUP BY date
