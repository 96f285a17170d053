-- with: intervals
SELECT * FROM intervals
