-- Per event day: sales, units, revenue, buyers and products of the fact (fact as in gold_sales_fact.sql).
WITH fact AS ({fact})
SELECT year, month, day, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       sum(amount_spent) AS revenue, count(DISTINCT user_id) AS users,
       count(DISTINCT product_id) AS products
FROM fact GROUP BY year, month, day
