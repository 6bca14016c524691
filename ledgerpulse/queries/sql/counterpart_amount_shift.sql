-- uses: payment_above_usual, payment_below_usual, credit_above_usual, credit_below_usual
FROM payment_above_usual UNION ALL FROM payment_below_usual
UNION ALL FROM credit_above_usual UNION ALL FROM credit_below_usual
