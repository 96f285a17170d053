-- with: bucketed
SELECT * FROM bucketed
