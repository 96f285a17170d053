-- with: demand
SELECT * FROM demand
