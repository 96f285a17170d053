-- with: timeline
SELECT * FROM timeline
