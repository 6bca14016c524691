-- uses: dated_decisions
SELECT * EXCLUDE (arrival_date) FROM dated_decisions
