-- uses: category_spend_increase, category_above_average, category_below_average
FROM category_spend_increase UNION ALL FROM category_above_average UNION ALL FROM category_below_average
